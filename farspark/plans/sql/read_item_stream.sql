-- Item lines with their 1-based position among the item lines of their stream.
with l as (select stream_id, "offset", any_value(payload) as payload from item_events group by all),
it as (select stream_id, "offset", payload,
              case when regexp_full_match(payload, '[+-]?\p{Nd}+')
                   then try_cast(translate(payload, '０１２３４５６７８９', '0123456789') as bigint) end as item
       from l),
pos as (select stream_id, "offset", row_number() over (partition by stream_id order by "offset")::bigint as seq, item
        from it where item is not null)
select stream_id, "offset", seq, item from pos
