-- Valid points per set.
select set_id, count(*)::bigint as n_points
from points
where x is not null and y is not null and isfinite(x) and isfinite(y)
group by set_id
