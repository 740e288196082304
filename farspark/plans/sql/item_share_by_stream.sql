-- The most common item's share of each stream's first 5000 items.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, "offset", payload,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
pos as (select stream_id, "offset", row_number() over (partition by stream_id order by "offset")::bigint as seq, item
        from it where item is not null),
h as (select stream_id, item, count(*)::bigint as cnt from pos where seq <= 5000 group by all),
nl as (select stream_id, sum(cnt)::bigint as n_items from h group by all)
select stream_id, n_items, (select count(*) from h h2 where h2.stream_id = nl.stream_id)::bigint as n_distinct,
       t.item as top_item, t.cnt as top_cnt, t.cnt::double / n_items as top_share
from nl join (select stream_id, item, cnt from (select *, row_number() over (partition by stream_id order by cnt desc, item) as rk from h) where rk = 1) t using (stream_id)
