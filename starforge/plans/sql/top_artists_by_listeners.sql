with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
c as (select artist, count(distinct case when userId <> '' then userId end) as listeners, count(*) as plays from u
      where page = 'NextSong' and artist is not null group by 1)
select artist, cast(listeners as bigint) as listeners, cast(plays as bigint) as plays,
  cast(rank() over (order by listeners desc) as integer) as rank from c qualify rank() over (order by listeners desc) <= 20
