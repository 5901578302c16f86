with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
e as (select * from u where ts is not null and userId <> ''),
c as (select userId, min(ts) as churn_ts, arg_min(level, (ts, level)) as level_at_churn from e where page = 'Cancellation Confirmation' group by 1)
select c.userId as user_id, make_timestamp(c.churn_ts * 1000) as churned_at, c.level_at_churn,
  cast((select count(*) from e where e.userId = c.userId and e.page = 'NextSong' and e.ts < c.churn_ts) as bigint) as plays_before from c
