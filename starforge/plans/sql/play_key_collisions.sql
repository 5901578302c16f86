with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select md5(cast(sessionId as varchar) || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) as playid, sessionId as session_id, make_timestamp((ts // 1000) * 1000000) as start_time,
  cast(count(*) as bigint) as plays
from u where page = 'NextSong' and ts is not null group by all having count(*) >= 2
