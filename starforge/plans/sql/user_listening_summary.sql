with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log)
select userId as user_id, cast(count(*) as bigint) as plays,
  cast(count(distinct case when song is not null and artist is not null then (song, artist) end) as bigint) as distinct_songs,
  cast(count(distinct sessionId) as bigint) as sessions, sum(length) as listened_seconds,
  make_timestamp(min(ts) * 1000) as first_play, make_timestamp(max(ts) * 1000) as last_play,
  arg_max(level, (ts, level)) as last_level
from u where page = 'NextSong' and ts is not null and userId <> '' group by 1
