select trim(STATE, ' ') as state, cast(count(*) as bigint) as storm_rows from storm_events
where md5('UNITED STATES' || trim(STATE, ' ')) not in (select md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) from temperature_readings where md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) is not null) group by 1
