select userId as user_id, firstName as first_name, lastName as last_name, gender, level from (
  select *, row_number() over (partition by userId order by ts desc nulls last, level desc nulls last, firstName desc nulls last,
                               lastName desc nulls last, gender desc nulls last) as rn
  from listen_log where page = 'NextSong') where rn = 1
