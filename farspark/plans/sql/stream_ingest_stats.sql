-- Deliveries, lines, items, bad lines, redeliveries, offsets and arrival span per stream.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, count(*)::bigint as n_lines,
              count(*) filter (where regexp_full_match(payload, '[+-]?\p{Nd}+')
                   and try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) is not null)::bigint as n_items
       from l group by all),
r as (select stream_id, count(*)::bigint as n_rows, min("offset") as min_offset, max("offset") as max_offset,
             min(received_at) as first_received, max(received_at) as last_received
      from item_events group by all)
select stream_id, n_rows, n_lines, n_items, n_lines - n_items as n_bad, n_rows - n_lines as n_redelivered,
       min_offset, max_offset, first_received, last_received
from r join it using (stream_id)
