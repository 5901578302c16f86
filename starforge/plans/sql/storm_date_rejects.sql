select EVENT_ID as event_id, BEGIN_YEARMONTH as begin_yearmonth, BEGIN_DAY as begin_day from storm_events
where (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) is null
