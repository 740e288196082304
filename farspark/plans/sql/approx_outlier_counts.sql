-- Grid estimate per set: points in sure and in uncertain cells.
with v as (select p.set_id, p.point_id, p.x, p.y, s.d, s.m, s.k from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0 and s.m >= 0),
c as (select set_id, m, floor(x / (d / (2.0::double * sqrt(2.0::double))))::bigint as i,
             floor(y / (d / (2.0::double * sqrt(2.0::double))))::bigint as j, count(*)::bigint as size
      from v group by all),
n as (select a.set_id, a.m, a.i, a.j, a.size,
             sum(case when abs(b.i - a.i) <= 1 and abs(b.j - a.j) <= 1 then b.size else 0 end)::bigint as n3,
             sum(b.size)::bigint as n7
      from c a join c b on a.set_id = b.set_id and abs(b.i - a.i) <= 3 and abs(b.j - a.j) <= 3
      group by a.set_id, a.m, a.i, a.j, a.size),
st as (select *, case when n7 <= m then 'sure' when n3 <= m then 'uncertain' else 'inlier' end as status from n)
select set_id, coalesce(sum(size) filter (where status = 'sure'), 0)::bigint as n_sure,
       coalesce(sum(size) filter (where status = 'uncertain'), 0)::bigint as n_uncertain
from st group by set_id
