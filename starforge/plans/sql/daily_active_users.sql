with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select cast(make_timestamp(ts * 1000) as date) as day, cast(count(distinct case when userId <> '' then userId end) as bigint) as active_users,
  cast(count(*) as bigint) as events, cast(count(*) filter (where page = 'NextSong') as bigint) as plays
from u where ts is not null group by 1
