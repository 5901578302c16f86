with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log),
w as (select cast(date_trunc('week', make_timestamp(ts * 1000)) as date) as week_start, song, artist, count(*) as plays_week from u
      where page = 'NextSong' and ts is not null and song is not null and artist is not null group by 1, 2, 3),
x as (select a.*, coalesce((select sum(b.plays_week) from w b where b.song = a.song and b.artist = a.artist
        and b.week_start >= a.week_start - interval 28 day and b.week_start < a.week_start), 0) / 4.0 as prior_avg from w a)
select week_start, song, artist, cast(plays_week as bigint) as plays_week, cast(prior_avg as double) as prior_avg from x
where plays_week >= 20 and plays_week >= 3 * prior_avg
