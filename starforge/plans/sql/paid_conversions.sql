with e as (select userId, ts, level from listen_log where ts is not null and userId <> ''),
f as (select userId, min(ts) as free_ts from e where level = 'free' group by 1),
p as (select e.userId, f.free_ts, min(e.ts) as paid_ts from e join f using (userId) where e.level = 'paid' and e.ts > f.free_ts group by 1, 2)
select userId as user_id, make_timestamp(free_ts * 1000) as free_since, make_timestamp(paid_ts * 1000) as converted_at,
  (paid_ts - free_ts) / 86400000.0 as days_to_convert from p
