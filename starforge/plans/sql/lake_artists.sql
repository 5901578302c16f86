with docs as (
  select path,
    json_extract_string(body, '$.song_id') as song_id,
    json_extract_string(body, '$.title') as title,
    json_extract_string(body, '$.artist_id') as artist_id,
    case when json_type(body, '$.year') in ('BIGINT','UBIGINT') then cast(json_extract_string(body, '$.year') as bigint) end as year,
    case when json_type(body, '$.duration') in ('DOUBLE','BIGINT','UBIGINT') then cast(json_extract_string(body, '$.duration') as double) end as duration,
    json_extract_string(body, '$.artist_name') as artist_name,
    json_extract_string(body, '$.artist_location') as artist_location,
    case when json_type(body, '$.artist_latitude') in ('DOUBLE','BIGINT','UBIGINT') then cast(json_extract_string(body, '$.artist_latitude') as double) end as artist_latitude,
    case when json_type(body, '$.artist_longitude') in ('DOUBLE','BIGINT','UBIGINT') then cast(json_extract_string(body, '$.artist_longitude') as double) end as artist_longitude
  from song_files where json_valid(body) and regexp_matches(body, '^\s*\{.*\}\s*$', 's')
),
chosen as (
  select * from (select *, row_number() over (partition by song_id order by path) as rn
                 from docs where song_id is not null) where rn = 1
)
select artist_id, artist_name as name, artist_location as location, artist_latitude as latitude, artist_longitude as longitude
from (select *, row_number() over (partition by artist_id order by path) as rn2 from chosen where artist_id is not null) where rn2 = 1
