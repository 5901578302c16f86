with r as (
  select trim(upper(State), ' ') as state, trim(upper(Country), ' ') as country, md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id,
         (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) as date, cast(AverageTemperature as double) as temperature
  from (select distinct * from temperature_readings)
  where (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) is not null and regexp_matches(AverageTemperature, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
)
select location_id, strftime(date, '%Y-%m') as date_year_month, temperature as average_temperature,
  avg(temperature) over (partition by location_id, month(date)) as baseline,
  temperature - avg(temperature) over (partition by location_id, month(date)) as anomaly from r
