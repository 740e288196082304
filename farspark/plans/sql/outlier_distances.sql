-- The (m+1)-th smallest distance from each point to the points of its set, by a plain all-pairs join.
with v as (select p.set_id, p.point_id, p.x, p.y, s.m from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y) and s.m >= 0),
ranked as (select a.set_id, a.point_id, a.m,
                  sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) as dist,
                  row_number() over (partition by a.set_id, a.point_id
                                     order by (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) as r
           from v a join v b on a.set_id = b.set_id)
select v.set_id, v.point_id, r.dist as min_d
from v left join ranked r on r.set_id = v.set_id and r.point_id = v.point_id and r.r = r.m + 1
