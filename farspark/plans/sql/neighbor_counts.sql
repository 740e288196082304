-- Exact neighbour counts by a plain all-pairs join within each set.
with v as (select p.set_id, p.point_id, p.x, p.y, s.d from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0)
select a.set_id, a.point_id, a.x, a.y, count(*)::bigint as n_neighbors
from v a join v b on a.set_id = b.set_id
 and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.d * a.d
group by a.set_id, a.point_id, a.x, a.y
