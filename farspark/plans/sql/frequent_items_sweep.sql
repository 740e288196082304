-- Exact frequent items for phi in {0.01, 0.02, 0.05, 0.1, 0.2}, all streams.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, "offset", payload,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
pos as (select stream_id, "offset", row_number() over (partition by stream_id order by "offset")::bigint as seq, item
        from it where item is not null),
h as (select stream_id, item, count(*)::bigint as cnt from pos where seq <= 5000 group by all),
nl as (select stream_id, sum(cnt)::bigint as n_items from h group by all),
ph as (select unnest(['0.01', '0.02', '0.05', '0.1', '0.2'])::decimal(6,4) as phi)
select h.stream_id, ph.phi, h.item, h.cnt from h join nl using (stream_id) cross join ph where h.cnt >= ph.phi * nl.n_items
