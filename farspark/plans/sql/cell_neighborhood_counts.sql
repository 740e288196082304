-- N3 and N7 of every non-empty cell by a plain self-join of the cell table.
with v as (select p.set_id, p.x, p.y, s.d from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0),
c as (select set_id,
             floor(x / (d / (2.0::double * sqrt(2.0::double))))::bigint as i,
             floor(y / (d / (2.0::double * sqrt(2.0::double))))::bigint as j,
             count(*)::bigint as size
      from v group by all)
select a.set_id, a.i, a.j, a.size,
       sum(case when abs(b.i - a.i) <= 1 and abs(b.j - a.j) <= 1 then b.size else 0 end)::bigint as n3,
       sum(b.size)::bigint as n7
from c a join c b on a.set_id = b.set_id and abs(b.i - a.i) <= 3 and abs(b.j - a.j) <= 3
group by a.set_id, a.i, a.j, a.size
