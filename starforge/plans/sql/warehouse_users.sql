with e as (select case when regexp_matches(userId, '^[+-]?[0-9]+$') then try_cast(userId as integer) end as uid, *
                from listen_log),
latest as (select uid, level from (select uid, level, row_number() over (partition by uid order by ts desc nulls first, level desc nulls last) as rn
                                   from e where uid is not null) where rn = 1)
select distinct e.uid as user_id, firstName as first_name, lastName as last_name, gender, latest.level
from e join latest using (uid) where e.uid is not null
