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
), p as (select row_number() over () as id, artist, song, length from listen_log where page = 'NextSong' and ts is not null),
l as (select p.id, any_value(p.artist) as artist, any_value(p.song) as song, count(*) as w, count(*) filter (where trunc(s.duration) = trunc(p.length)) as h
  from p join staged s on s.title = p.song and s.artist_name = p.artist group by p.id)
select artist, song, cast(count(*) as bigint) as plays, cast(sum(w) as bigint) as warehouse_links, cast(sum(h) as bigint) as hourly_links,
  cast(count(*) filter (where h = 0) as bigint) as hourly_unmatched
from l group by 1, 2 having sum(w) > sum(h)
