-- Runs of positions at which an item fills at least phi of the latest 1000 items, by counting at every position.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, "offset", payload,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
pos as (select stream_id, row_number() over (partition by stream_id order by "offset")::bigint as seq, item
        from it where item is not null),
ok as (select stream_id, phi, max(seq) as n_items from streams join pos using (stream_id)
       where phi > 0 and phi < 1 and epsilon > 0 and epsilon < 1 and delta > 0 and delta < 1 group by all),
often as (select stream_id, item, phi, n_items from pos join ok using (stream_id)
          group by all having count(*) >= phi * 1000),
hits as (select stream_id, item, phi, n_items, unnest(range(greatest(seq, 1000), least(seq + 999, n_items) + 1)) as t
         from pos join often using (stream_id, item)),
hot as (select stream_id, item, t, count(*) as cnt from hits group by stream_id, item, phi, t having count(*) >= phi * 1000),
runs as (select *, t - row_number() over (partition by stream_id, item order by t) as run from hot)
select stream_id, item, min(t)::bigint as from_seq, max(t)::bigint as to_seq, max(cnt)::bigint as peak_cnt
from runs group by stream_id, item, run
