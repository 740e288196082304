-- Point count, exact outliers and grid estimate per usable set, from raw files.
with l as (select file_name, line_no, any_value(set_id) as set_id, any_value(text) as text from point_lines group by all),
f as (select *, string_split(text, ',') as fs from l),
p as (select *, len(fs) as nf,
             regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') as fx,
             regexp_replace(coalesce(fs[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') as fy
      from f),
q as (select *,
             case when regexp_full_match(fx, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  then try_cast(fx as double) end as x0,
             case when regexp_full_match(fy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  then try_cast(fy as double) end as y0
      from p),
r as (select file_name, line_no, set_id, text,
             case when isfinite(x0) then x0 end as x, case when isfinite(y0) then y0 end as y,
             case when nf < 2 then 'too_few_fields' when x0 is null or not isfinite(x0) then 'bad_x'
                  when y0 is null or not isfinite(y0) then 'bad_y' end as reason
      from q),
v as (select r.set_id, r.file_name, r.line_no, r.x, r.y, s.d, s.m from r join point_sets s using (set_id)
      where r.reason is null and s.d > 0 and s.m >= 0 and s.k >= 1),
nb as (select a.set_id, a.file_name, a.line_no, a.m, count(*)::bigint as n_neighbors
       from v a join v b on a.set_id = b.set_id and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.d * a.d
       group by all),
c as (select set_id, m, floor(x / (d / (2.0::double * sqrt(2.0::double))))::bigint as i,
             floor(y / (d / (2.0::double * sqrt(2.0::double))))::bigint as j, count(*)::bigint as size
      from v group by all),
n as (select a.set_id, a.m, a.i, a.j, a.size,
             sum(case when abs(b.i - a.i) <= 1 and abs(b.j - a.j) <= 1 then b.size else 0 end)::bigint as n3,
             sum(b.size)::bigint as n7
      from c a join c b on a.set_id = b.set_id and abs(b.i - a.i) <= 3 and abs(b.j - a.j) <= 3
      group by a.set_id, a.m, a.i, a.j, a.size),
g as (select set_id, coalesce(sum(size) filter (where n7 <= m), 0)::bigint as n_sure,
             coalesce(sum(size) filter (where n7 > m and n3 <= m), 0)::bigint as n_uncertain from n group by all),
e as (select set_id, count(*)::bigint as n_points, count(*) filter (where n_neighbors <= m)::bigint as n_outliers from nb group by all)
select e.set_id, e.n_points, e.n_outliers, g.n_sure, g.n_uncertain from e join g using (set_id)
