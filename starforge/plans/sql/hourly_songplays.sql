with staged as (
  select path,
    json_extract_string(body, '$.song_id') as song_id,
    json_extract_string(body, '$.title') as title,
    json_extract_string(body, '$.artist_id') as artist_id,
    try_cast(trunc((case when regexp_matches(json_extract_string(body, '$.year'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then cast(json_extract_string(body, '$.year') as double) end)) as integer) as year,
    (case when regexp_matches(json_extract_string(body, '$.duration'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then cast(json_extract_string(body, '$.duration') as double) end) as duration,
    json_extract_string(body, '$.artist_name') as artist_name,
    json_extract_string(body, '$.artist_location') as artist_location,
    (case when regexp_matches(json_extract_string(body, '$.artist_latitude'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then cast(json_extract_string(body, '$.artist_latitude') as double) end) as artist_latitude,
    (case when regexp_matches(json_extract_string(body, '$.artist_longitude'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then cast(json_extract_string(body, '$.artist_longitude') as double) end) as artist_longitude,
    try_cast(trunc((case when regexp_matches(json_extract_string(body, '$.num_songs'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then cast(json_extract_string(body, '$.num_songs') as double) end)) as integer) as num_songs
  from song_files where json_valid(body) and regexp_matches(body, '^\s*\{.*\}\s*$', 's')
),
p as (select * from listen_log where page = 'NextSong' and ts is not null)
select md5(cast(p.sessionId as varchar) || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) as playid, make_timestamp((ts // 1000) * 1000000) as start_time,
  case when regexp_matches(p.userId, '^[+-]?[0-9]+$') then try_cast(p.userId as integer) end as userid, p.level,
  s.song_id as songid, s.artist_id as artistid, try_cast(p.sessionId as integer) as sessionid, p.location, p.userAgent as user_agent
from p left join staged s on p.song = s.title and p.artist = s.artist_name
  and cast(trunc(p.length) as bigint) = cast(trunc(s.duration) as bigint)
