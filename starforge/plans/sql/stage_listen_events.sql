select artist, auth, firstName, gender, try_cast(itemInSession as integer) as itemInSession, lastName,
  cast(length as float) as length, level, location, method, page, cast(cast(trunc(registration) as bigint) as varchar) as registration,
  try_cast(sessionId as integer) as sessionId, song, try_cast(status as smallint) as status, ts, userAgent,
  case when regexp_matches(userId, '^[+-]?[0-9]+$') then try_cast(userId as integer) end as userId, log_file
from listen_log
