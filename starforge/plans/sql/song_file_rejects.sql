select path, cast(length(body) as integer) as body_chars from song_files where not coalesce(json_valid(body) and regexp_matches(body, '^\s*\{.*\}\s*$', 's'), false)
