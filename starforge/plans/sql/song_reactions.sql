with u as (select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId from listen_log where ts is not null),
p as (select * from u where page = 'NextSong'),
r as (select *, row_number() over () as id from u where page in ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
earlier as (select r.id, r.page, p.artist, p.song,
  row_number() over (partition by r.id order by p.ts desc, p.itemInSession desc nulls last, p.artist desc nulls last, p.song desc nulls last) as back
  from r join p on p.sessionId = r.sessionId
    and (p.ts < r.ts or p.ts = r.ts and (p.itemInSession < r.itemInSession or p.itemInSession is null and r.itemInSession is not null))),
marks as (select artist, song, page from p union all select artist, song, page from earlier where back = 1)
select artist, song, count(*) filter (where page = 'NextSong') as plays, count(*) filter (where page = 'Thumbs Up') as thumbs_up,
  count(*) filter (where page = 'Thumbs Down') as thumbs_down, count(*) filter (where page = 'Add to Playlist') as playlist_adds
from marks group by artist, song
