with r as (
  select trim(upper(State), ' ') as state, trim(upper(Country), ' ') as country, md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id,
         (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) as date, cast(AverageTemperature as double) as temperature
  from (select distinct * from temperature_readings)
  where (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) is not null and regexp_matches(AverageTemperature, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
),
a as (select state, country, cast(year(date) as integer) as year, count(*) as months, avg(temperature) as m from r group by 1, 2, 3)
select state, country, cast(count(*) as bigint) as years, min(year) as first_year, max(year) as last_year,
  case when count(*) >= 2 then 10 * regr_slope(m, year) end as slope_per_decade from a where months = 12 group by 1, 2
