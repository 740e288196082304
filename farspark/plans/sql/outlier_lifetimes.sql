-- Points with at most m neighbours at their own load time, and the load time that ended it, by a plain all-pairs join.
with v as (select p.set_id, p.point_id, p.x, p.y, p.loaded_at, s.d, s.m from points p join point_sets s using (set_id)
           where p.x is not null and p.y is not null and isfinite(p.x) and isfinite(p.y)
             and s.d > 0 and s.m >= 0),
arrivals as (
    select a.set_id, a.point_id, a.loaded_at, a.m, b.loaded_at as seen_at, count(*) as n
    from v a join v b on a.set_id = b.set_id
     and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.d * a.d
    group by all),
totals as (select *, sum(n) over (partition by set_id, point_id order by seen_at) as total from arrivals)
select set_id, point_id, loaded_at, max(total) filter (where seen_at <= loaded_at)::bigint as n_at_load,
       min(seen_at) filter (where total > m) as cleared_at
from totals
group by set_id, point_id, loaded_at, m
having max(total) filter (where seen_at <= loaded_at) <= m
