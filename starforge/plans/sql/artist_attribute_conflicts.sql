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
)
select * from (select artist_id, cast(count(*) as bigint) as records,
   cast(count(distinct {'v': artist_name}) as bigint) as names, cast(count(distinct {'v': artist_location}) as bigint) as locations,
   cast(count(distinct {'a': artist_latitude, 'b': artist_longitude}) as bigint) as coordinates
 from staged where artist_id is not null group by 1) where names > 1 or locations > 1 or coordinates > 1
