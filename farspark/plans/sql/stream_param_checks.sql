-- Usable frequent-items parameters, reservoir size ceil(1/phi) and sticky constant r.
select stream_id, ok,
       case when ok then ((10000 + (phi * 10000)::bigint - 1) // (phi * 10000)::bigint)::bigint end as m,
       case when ok then ln(1.0::double / (phi::double * delta::double)) / epsilon::double end as r
from (select *, coalesce(phi > 0 and phi < 1 and epsilon > 0 and epsilon < 1 and delta > 0 and delta < 1, false) as ok
      from streams)
