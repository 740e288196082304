-- Offsets delivered more than once.
select stream_id, "offset", count(*)::bigint as n_deliveries, count(distinct batch_id)::bigint as n_batches,
       min(batch_id) as first_batch, max(batch_id) as last_batch, min(received_at) as first_received
from item_events group by all having count(*) > 1
