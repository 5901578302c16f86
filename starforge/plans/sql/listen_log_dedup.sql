select artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration,
  sessionId, song, status, ts, userAgent, userId, min(log_file) as log_file from listen_log group by all
