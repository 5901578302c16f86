select * from storm_events qualify row_number() over (partition by EVENT_ID order by EVENT_ID) = 1
