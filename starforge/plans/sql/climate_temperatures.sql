select strftime((case when regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(dt, '%Y-%m-%d')::date end), '%Y-%m') as date_year_month, md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id,
  AverageTemperature as average_temperature, AverageTemperatureUncertainty as average_temperature_uncertainty from temperature_readings
