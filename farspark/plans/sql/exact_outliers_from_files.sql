-- Exact outliers of each set straight from its files, by a plain all-pairs join.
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
      where r.reason is null and s.d > 0 and s.m >= 0)
select a.set_id, a.file_name, a.line_no, a.x, a.y, count(*)::bigint as n_neighbors
from v a join v b on a.set_id = b.set_id and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.d * a.d
group by a.set_id, a.file_name, a.line_no, a.x, a.y, a.m having count(*) <= a.m
