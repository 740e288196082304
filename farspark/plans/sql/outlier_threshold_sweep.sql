-- Exact and grid outlier counts at D = f*d, M = floor(g*m) for f, g in {0.5, 1, 2}.
with f as (select unnest([0.5, 1.0, 2.0]::double[]) as f),
g as (select unnest([0.5, 1.0, 2.0]::double[]) as g),
v as (select p.set_id, p.point_id, p.x, p.y, f.f, f.f * s.d as dist, s.m
      from points p join point_sets s using (set_id) cross join f
      where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
        and s.d > 0 and s.m >= 0),
nb as (select a.set_id, a.f, a.point_id, count(*)::bigint as n_neighbors
       from v a join v b on a.set_id = b.set_id and a.f = b.f
        and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.dist * a.dist
       group by all),
c as (select set_id, f, floor(x / (dist / (2.0::double * sqrt(2.0::double))))::bigint as i,
             floor(y / (dist / (2.0::double * sqrt(2.0::double))))::bigint as j, count(*)::bigint as size
      from v group by all),
n as (select a.set_id, a.f, a.i, a.j, a.size,
             sum(case when abs(b.i - a.i) <= 1 and abs(b.j - a.j) <= 1 then b.size else 0 end)::bigint as n3,
             sum(b.size)::bigint as n7
      from c a join c b on a.set_id = b.set_id and a.f = b.f and abs(b.i - a.i) <= 3 and abs(b.j - a.j) <= 3
      group by all),
combos as (select distinct v.set_id, v.f, g.g, v.dist, floor(g.g * v.m)::bigint as m_used from v cross join g),
ex as (select c.set_id, c.f, c.g, count(nb.point_id)::bigint as n_outliers
       from combos c left join nb on nb.set_id = c.set_id and nb.f = c.f and nb.n_neighbors <= c.m_used
       group by all),
gr as (select c.set_id, c.f, c.g,
              coalesce(sum(n.size) filter (where n.n7 <= c.m_used), 0)::bigint as n_sure,
              coalesce(sum(n.size) filter (where n.n7 > c.m_used and n.n3 <= c.m_used), 0)::bigint as n_uncertain
       from combos c join n on n.set_id = c.set_id and n.f = c.f group by all)
select c.set_id, c.f, c.g, c.dist, c.m_used, ex.n_outliers, gr.n_sure, gr.n_uncertain
from combos c join ex using (set_id, f, g) join gr using (set_id, f, g)
