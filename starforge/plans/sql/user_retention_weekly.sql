with w as (select distinct userId, cast(date_trunc('week', make_timestamp(ts * 1000)) as date) as week from listen_log where ts is not null and userId <> ''),
c as (select userId, min(week) as cohort_week from w group by 1),
sz as (select cohort_week, count(*) as cohort_size from c group by 1),
a as (select c.cohort_week, cast(date_diff('day', c.cohort_week, w.week) / 7 as integer) as week_offset, count(*) as active_users
      from w join c using (userId) group by 1, 2)
select a.cohort_week, a.week_offset, cast(active_users as bigint) as active_users, cast(cohort_size as bigint) as cohort_size,
  active_users / cohort_size as retention from a join sz using (cohort_week)
