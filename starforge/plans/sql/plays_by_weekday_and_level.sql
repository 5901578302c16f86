with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select cast(dayofweek(make_timestamp(ts * 1000)) + 1 as integer) as weekday, level, cast(count(*) as bigint) as plays
from u where page = 'NextSong' and ts is not null group by 1, 2
