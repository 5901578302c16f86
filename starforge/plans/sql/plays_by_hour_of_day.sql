with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select cast(hour(make_timestamp(ts * 1000)) as integer) as hour, cast(count(*) as bigint) as plays,
  cast(count(distinct case when userId <> '' then userId end) as bigint) as listeners
from u where page = 'NextSong' and ts is not null group by 1
