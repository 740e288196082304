-- The k least populated non-empty cells of each set, ties by i then j.
with v as (select p.set_id, p.x, p.y, s.d, s.k from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0 and s.k >= 1),
c as (select set_id, k, floor(x / (d / (2.0::double * sqrt(2.0::double))))::bigint as i,
             floor(y / (d / (2.0::double * sqrt(2.0::double))))::bigint as j, count(*)::bigint as size
      from v group by all),
r as (select *, row_number() over (partition by set_id order by size, i, j) as rk from c)
select set_id, rk::int as rank, i, j, size from r where rk <= k
