with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
e as (select userId, ts, page, lag(ts) over (partition by userId order by ts) as prev from u where ts is not null and userId <> ''),
g as (select *, sum(case when prev is null or ts - prev > 1800000 then 1 else 0 end) over (partition by userId order by ts rows unbounded preceding) as sid from e)
select userId as user_id, make_timestamp(min(ts) * 1000) as session_start, make_timestamp(max(ts) * 1000) as session_end,
  cast(count(*) as bigint) as events, cast(count(*) filter (where page = 'NextSong') as bigint) as plays from g group by userId, sid
