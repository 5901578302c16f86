with ev as (select * from storm_events qualify row_number() over (partition by EVENT_ID order by EVENT_ID) = 1),
c as (select try_cast(substr(BEGIN_YEARMONTH, 5, 2) as integer) as month, EVENT_TYPE as event_type, count(*) as events from ev group by 1, 2)
select month, event_type, cast(events as bigint) as events, events / sum(events) over (partition by event_type) as share from c
