with s as (select (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) as start_date, md5('UNITED STATES' || trim(STATE, ' ')) as location_id from storm_events),
loc as (select location_id, count(*) as n from (select distinct md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id, trim(upper(State), ' ') as state, trim(upper(Country), ' ') as country from temperature_readings) group by 1),
dat as (select date, count(*) as n from (select (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) as date from storm_events union select (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) from temperature_readings) where date is not null group by 1),
a as (select 'storm_locations' as check_name, count(*) as total_rows, count(*) filter (where loc.n >= 1) as matched_rows,
        count(*) filter (where loc.n is null) as missing_rows, count(*) filter (where loc.n > 1) as repeated_rows
      from s left join loc using (location_id)),
b as (select 'storm_dates' as check_name, count(*) as total_rows, count(*) filter (where dat.n >= 1) as matched_rows,
        count(*) filter (where dat.n is null) as missing_rows, count(*) filter (where dat.n > 1) as repeated_rows
      from s left join dat on s.start_date = dat.date)
select check_name, cast(total_rows as bigint) total_rows, cast(matched_rows as bigint) matched_rows, cast(missing_rows as bigint) missing_rows,
  cast(repeated_rows as bigint) repeated_rows, matched_rows > 0 as passed from a
union all
select check_name, cast(total_rows as bigint), cast(matched_rows as bigint), cast(missing_rows as bigint), cast(repeated_rows as bigint),
  missing_rows = 0 and repeated_rows = 0 from b
