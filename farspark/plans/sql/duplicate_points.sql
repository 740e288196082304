-- Coordinates held by more than one valid point of a set.
select set_id, (case when x = 0 then 0.0::double else x end) as x, (case when y = 0 then 0.0::double else y end) as y, count(*)::bigint as n, min(point_id) as min_point_id
from points
where x is not null and y is not null and isfinite(x) and isfinite(y)
group by set_id, (case when x = 0 then 0.0::double else x end), (case when y = 0 then 0.0::double else y end)
having count(*) > 1
