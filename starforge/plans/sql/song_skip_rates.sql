with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log), p as (select *, try_cast(trunc(length) as bigint) * 1000 as ms,
  (select min(b.ts) from u b where b.page = 'NextSong' and b.sessionId = u.sessionId and b.ts > u.ts) as nxt
  from u where page = 'NextSong' and ts is not null)
select artist, song, cast(count(*) as bigint) as plays,
  cast(count(*) filter (where nxt is not null and length is not null) as bigint) as judged,
  cast(count(*) filter (where nxt - ts < ms) as bigint) as skipped,
  case when count(*) filter (where nxt is not null and length is not null) > 0
    then count(*) filter (where nxt - ts < ms) / cast(count(*) filter (where nxt is not null and length is not null) as double) end as skip_rate
from p group by 1, 2
