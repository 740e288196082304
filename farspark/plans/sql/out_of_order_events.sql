-- Lines whose first arrival is later than the first arrival of a higher offset.
with f as (select stream_id, "offset", min(received_at) as fa from item_events group by all),
w as (select *, min(fa) over (partition by stream_id order by "offset"
                              rows between 1 following and unbounded following) as later from f)
select stream_id, count(*)::bigint as n_lines, count(*) filter (where fa > later)::bigint as n_late
from w group by all
