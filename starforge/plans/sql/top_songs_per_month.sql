with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
c as (select strftime(make_timestamp(ts * 1000), '%Y-%m') as month, song, artist, count(*) as plays from u
      where page = 'NextSong' and ts is not null and song is not null and artist is not null group by 1, 2, 3)
select month, song, artist, cast(plays as bigint) as plays, cast(rank() over (partition by month order by plays desc) as integer) as rank
from c qualify rank() over (partition by month order by plays desc) <= 10
