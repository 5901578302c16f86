select start_time, cast(hour(start_time) as smallint) as hour, cast(day(start_time) as smallint) as day,
  cast(week(start_time) as smallint) as week, cast(month(start_time) as smallint) as month, cast(year(start_time) as smallint) as year,
  cast(dayofweek(start_time) as smallint) as weekday
from (select distinct make_timestamp((ts // 1000) * 1000000) as start_time from listen_log where ts is not null)
