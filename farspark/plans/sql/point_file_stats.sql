-- Stored, distinct, well-formed and malformed lines per point file.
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
s as (select file_name, count(*)::bigint as n_lines, count(*) filter (where reason is null)::bigint as n_points from r group by all),
t as (select file_name, any_value(set_id) as set_id, count(*)::bigint as n_rows, bool_or(ends_with(text, chr(13))) as crlf from point_lines group by all)
select t.file_name, t.set_id, t.n_rows, s.n_lines, s.n_points, s.n_lines - s.n_points as n_malformed, t.n_rows > s.n_lines as delivered_twice, t.crlf from t join s using (file_name)
