select log_file, file_date, cast(count(*) as bigint) as rows, cast(count(*) filter (where ts is null) as bigint) as null_ts_rows,
  cast(count(*) filter (where ev < file_date) as bigint) as late_rows,
  cast(coalesce(max(case when ev < file_date then date_diff('day', ev, file_date) end), 0) as integer) as max_days_late
from (select log_file, ts, cast(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events', 1) as date) as file_date,
             cast(make_timestamp(ts * 1000) as date) as ev from listen_log) group by 1, 2
