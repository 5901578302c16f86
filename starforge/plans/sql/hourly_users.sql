select distinct case when regexp_matches(userId, '^[+-]?[0-9]+$') then try_cast(userId as integer) end as userid,
  firstName as first_name, lastName as last_name, gender, level from listen_log where page = 'NextSong'
