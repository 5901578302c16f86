with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log), p as (select *, try_cast(trunc(length) as bigint) * 1000 as ms,
  (select min(b.ts) from u b where b.page = 'NextSong' and b.sessionId = u.sessionId and b.ts > u.ts) as nxt
  from u where page = 'NextSong' and ts is not null), r as (select ts, least(ts + ms, coalesce(nxt, ts + ms)) as e from p where ms >= 1000),
d as (select distinct ts // 86400000 * 86400000 as midnight from r),
t as (select ts as moment from r union select midnight from d),
n as (select moment, (select count(*) from r where r.ts <= moment and moment < r.e) as n from t)
select make_timestamp(midnight * 1000)::date as day, cast(max(n) as bigint) as peak, make_timestamp(arg_min(moment, (-n, moment)) * 1000) as peak_at
from d join n on moment >= midnight and moment < midnight + 86400000 group by midnight
