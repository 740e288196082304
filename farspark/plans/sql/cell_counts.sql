-- Points per non-empty grid cell.
with v as (select p.set_id, p.x, p.y, s.d from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0)
select set_id,
       floor(x / (d / (2.0::double * sqrt(2.0::double))))::bigint as i,
       floor(y / (d / (2.0::double * sqrt(2.0::double))))::bigint as j,
       count(*)::bigint as size
from v group by all
