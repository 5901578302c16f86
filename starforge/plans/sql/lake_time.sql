select start_time, cast(hour(start_time) as integer) as hour, cast(day(start_time) as integer) as day,
  cast(week(start_time) as integer) as week, cast(month(start_time) as integer) as month, cast(year(start_time) as integer) as year,
  cast(dayofweek(start_time) + 1 as integer) as weekday
from (select distinct make_timestamp((ts // 1000) * 1000000) as start_time from listen_log where page = 'NextSong' and ts is not null)
