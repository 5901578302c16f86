with ev as (
  select EVENT_ID, EPISODE_ID, EVENT_TYPE, DEATHS_DIRECT, INJURIES_DIRECT,
         trim(upper(STATE), ' ') as state, cast(substr(BEGIN_YEARMONTH, 1, 4) as integer) as year,
         (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) as start_date, md5('UNITED STATES' || trim(STATE, ' ')) as location_id,
         (case
    when DAMAGE_PROPERTY is null then null
    when regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g') = '' then 0.0
    when regexp_matches(right(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g'), 1), '^[A-Z]$') then
      (case when length(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g')) = 1 then 1.0
            when regexp_matches(left(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g'), -1), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
              then cast(left(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g'), -1) as double) end)
      * (case right(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g'), 1) when 'K' then 1e3 when 'M' then 1e6 when 'B' then 1e9 else 1.0 end)
    when regexp_matches(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
      then cast(regexp_replace(upper(DAMAGE_PROPERTY), '[^0-9A-Z.]', '', 'g') as double)
  end) as dp, (case
    when DAMAGE_CROPS is null then null
    when regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g') = '' then 0.0
    when regexp_matches(right(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), 1), '^[A-Z]$') then
      (case when length(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g')) = 1 then 1.0
            when regexp_matches(left(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), -1), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
              then cast(left(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), -1) as double) end)
      * (case right(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), 1) when 'K' then 1e3 when 'M' then 1e6 when 'B' then 1e9 else 1.0 end)
    when regexp_matches(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
      then cast(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g') as double)
  end) as dc
  from (select * from storm_events qualify row_number() over (partition by EVENT_ID order by EVENT_ID) = 1)
), s as (select location_id, strftime(start_date, '%Y-%m') as m from ev where start_date is not null),
a as (select location_id, date_year_month as m, avg(anomaly) as anomaly from (with r as (
  select trim(upper(State), ' ') as state, trim(upper(Country), ' ') as country, md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id,
         (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) as date, cast(AverageTemperature as double) as temperature
  from (select distinct * from temperature_readings)
  where (case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end) is not null and regexp_matches(AverageTemperature, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
)
select location_id, strftime(date, '%Y-%m') as date_year_month, temperature as average_temperature,
  avg(temperature) over (partition by location_id, month(date)) as baseline,
  temperature - avg(temperature) over (partition by location_id, month(date)) as anomaly from r) group by 1, 2),
months as (select a.*, (select count(*) from s where s.location_id = a.location_id and s.m = a.m) as n from a
  where a.m between (select min(m) from s) and (select max(m) from s))
select location_id, cast(count(*) as bigint) as months, cast(sum(n) as bigint) as storm_events,
  case when min(n) < max(n) and min(anomaly) < max(anomaly) then corr(n, anomaly) end as correlation
from months group by 1 having sum(n) > 0
