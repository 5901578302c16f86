with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log) select sessionId as session_id, max(userId) as user_id, make_timestamp(min(ts) * 1000) as start_time,
  make_timestamp(max(ts) * 1000) as end_time, (max(ts) - min(ts)) / 1000.0 as duration_seconds, cast(count(*) as bigint) as events,
  cast(count(*) filter (where page = 'NextSong') as bigint) as plays, arg_min(level, (ts, level)) as level_at_start
from u where ts is not null group by 1
