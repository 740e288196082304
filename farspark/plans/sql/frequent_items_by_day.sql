-- Items with cnt >= phi * n_items among each usable stream's items of a UTC day, by earliest delivery.
with l as (select stream_id, "offset", any_value(payload) as payload, min(epoch_us(received_at)) as first_us from item_events group by all),
it as (select stream_id, date '1970-01-01' + (first_us // 86400000000)::int as day,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
h as (select stream_id, day, item, count(*)::bigint as cnt from it where item is not null group by all),
d as (select stream_id, day, sum(cnt)::bigint as n_items from h group by all),
ok as (select stream_id, phi from streams where phi > 0 and phi < 1 and epsilon > 0 and epsilon < 1 and delta > 0 and delta < 1)
select stream_id, day, item, cnt, n_items from h join d using (stream_id, day) join ok using (stream_id) where cnt >= phi * n_items
