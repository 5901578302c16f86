with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
e as (select userId, ts, level, lag(level) over (partition by userId order by ts, level) as prev,
             row_number() over (partition by userId order by ts, level) as i, count(*) over (partition by userId) as n
      from u where ts is not null and userId <> ''),
s as (select userId, ts, level, i, n, lead(ts) over (partition by userId order by ts, level, i) as next_ts,
             lead(i) over (partition by userId order by ts, level, i) as next_i
      from e where i = 1 or prev is distinct from level)
select userId as user_id, level, make_timestamp(ts * 1000) as valid_from, make_timestamp(next_ts * 1000) as valid_to,
  cast(coalesce(next_i, n + 1) - i as bigint) as events from s
