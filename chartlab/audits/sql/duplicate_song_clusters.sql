WITH RECURSIVE hubs AS (
    SELECT song_id, min(song_id) OVER (PARTITION BY spotify_track_id) AS hub
    FROM songs
    WHERE spotify_track_id IS NOT NULL
    UNION
    SELECT song_id, min(song_id) OVER (
        PARTITION BY artist_id,
                     trim(regexp_replace(lower(title), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'), ' ')
    )
    FROM songs
), links AS (
    SELECT unnest([song_id, hub]) AS song_id, unnest([hub, song_id]) AS partner
    FROM hubs
    WHERE song_id <> hub
), reached(song_id, origin) AS (
    SELECT song_id, song_id FROM links GROUP BY song_id HAVING song_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (song_id)
), members AS (
    SELECT song_id, min(origin) AS cluster_id FROM reached GROUP BY song_id
)
SELECT song_id, cluster_id, count(*) OVER same AS cluster_size, min(rank) OVER same AS best_rank
FROM members JOIN songs USING (song_id)
WINDOW same AS (PARTITION BY cluster_id)
