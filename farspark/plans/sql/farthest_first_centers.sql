-- Farthest-first centres per set, from the smallest point_id, ties to the smallest point_id.
with recursive v as (
  select p.set_id, p.point_id, p.x, p.y, s.k from points p join point_sets s using (set_id)
  where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
    and s.m >= 0 and s.k >= 1 and s.l >= 1),
c1 as (select * from v where (set_id, point_id) in (select set_id, min(point_id) from v group by set_id)),
r as (
  select v.set_id, 1 as rank, v.point_id, v.x, v.y, v.k,
         sqrt((v.x - c1.x) * (v.x - c1.x) + (v.y - c1.y) * (v.y - c1.y)) as dist,
         c1.point_id as cid, c1.x as cx, c1.y as cy
  from v join c1 using (set_id)
  union all
  select w.set_id, w.rank + 1, w.point_id, w.x, w.y, w.k,
         least(w.dist, sqrt((w.x - w.nx) * (w.x - w.nx) + (w.y - w.ny) * (w.y - w.ny))), w.nid, w.nx, w.ny
  from (select r.*,
               first_value(point_id) over (partition by set_id order by dist desc, point_id) as nid,
               first_value(x) over (partition by set_id order by dist desc, point_id) as nx,
               first_value(y) over (partition by set_id order by dist desc, point_id) as ny,
               max(dist) over (partition by set_id) as far
        from r) w
  where w.rank < w.k and w.far > 0),
centers as (select distinct set_id, rank, cid as point_id, cx as x, cy as y from r),
curve as (select set_id, rank, max(dist) as radius from r group by all)
select set_id, rank::int as rank, point_id, x, y from centers
