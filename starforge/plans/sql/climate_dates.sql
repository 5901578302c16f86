select date, cast(year(date) as integer) as year, cast(month(date) as integer) as month,
  cast(day(date) as integer) as day, strftime(date, '%Y-%m') as year_month
from (select (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) as date from storm_events union select (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) from temperature_readings)
