-- Which jobs may run on each registered set.
select set_id,
       coalesce(d > 0, false) as distance_ok,
       coalesce(d > 0, false) and coalesce(m >= 0 and k >= 1, false) as outlier_ok,
       coalesce(m >= 0 and k >= 1 and l >= 1, false) as kcenter_ok
from point_sets
