-- Rows, valid points, unreadable values, distinct coordinates and bounding box per set.
with t as (
  select set_id, x, y,
         (x is not null and y is not null and isfinite(x) and isfinite(y)) as ok,
         (x is null or y is null) as has_null
  from points)
select set_id,
       count(*)::bigint as n_rows,
       count(*) filter (where ok)::bigint as n_valid,
       count(*) filter (where has_null)::bigint as n_null,
       count(*) filter (where not has_null and not ok)::bigint as n_nonfinite,
       count(distinct case when ok then ((case when x = 0 then 0.0::double else x end), (case when y = 0 then 0.0::double else y end)) end)::bigint as n_distinct,
       min(x) filter (where ok) as min_x, max(x) filter (where ok) as max_x,
       min(y) filter (where ok) as min_y, max(y) filter (where ok) as max_y
from t group by set_id
