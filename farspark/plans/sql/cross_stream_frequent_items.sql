-- Items frequent (exactly) in at least two usable streams.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, "offset", payload,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
pos as (select stream_id, "offset", row_number() over (partition by stream_id order by "offset")::bigint as seq, item
        from it where item is not null),
h as (select stream_id, item, count(*)::bigint as cnt from pos where seq <= 5000 group by all),
nl as (select stream_id, sum(cnt)::bigint as n_items from h group by all),
ok as (select stream_id, phi from streams where phi > 0 and phi < 1 and epsilon > 0 and epsilon < 1 and delta > 0 and delta < 1),
e as (select h.stream_id, h.item, h.cnt from h join nl using (stream_id) join ok using (stream_id) where h.cnt >= ok.phi * nl.n_items)
select item, count(*)::bigint as n_streams, sum(cnt)::bigint as total_cnt, min(stream_id) as min_stream_id from e group by item having count(*) >= 2
