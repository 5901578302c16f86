with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select userId as user_id, strftime(make_timestamp(ts * 1000), '%Y-%m') as month, level, cast(count(*) as bigint) as plays,
  coalesce(sum(length), 0.0) as listened_seconds
from u where page = 'NextSong' and ts is not null and userId <> '' group by 1, 2, 3
