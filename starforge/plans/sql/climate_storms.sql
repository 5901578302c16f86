select (case when regexp_matches(BEGIN_DAY, '^[0-9]+$') and try_cast(BEGIN_DAY as integer) is not null
       and regexp_matches(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '^[0-9]{8}$')
  then try_strptime(BEGIN_YEARMONTH || lpad(cast(try_cast(BEGIN_DAY as integer) as varchar), 2, '0'), '%Y%m%d')::date end) as start_date, EVENT_ID as event_id, EPISODE_ID as episode_id, md5('UNITED STATES' || trim(STATE, ' ')) as location_id,
  EVENT_TYPE as event_type, MAGNITUDE_TYPE as magnitude_type, MAGNITUDE as magnitude,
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
  end) as damage_property, (case
    when DAMAGE_CROPS is null then null
    when regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g') = '' then 0.0
    when regexp_matches(right(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), 1), '^[A-Z]$') then
      (case when length(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g')) = 1 then 1.0
            when regexp_matches(left(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), -1), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
              then cast(left(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), -1) as double) end)
      * (case right(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), 1) when 'K' then 1e3 when 'M' then 1e6 when 'B' then 1e9 else 1.0 end)
    when regexp_matches(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
      then cast(regexp_replace(upper(DAMAGE_CROPS), '[^0-9A-Z.]', '', 'g') as double)
  end) as damage_crops,
  DEATHS_DIRECT as deaths_direct, INJURIES_DIRECT as injuries_direct from storm_events
