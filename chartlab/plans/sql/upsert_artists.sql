WITH charted AS (
    SELECT artist AS name, min([page_id, pos]) AS debut, count(DISTINCT (page_id, pos)) AS entries
    FROM {{complete_entries}}
    GROUP BY artist
), used AS (
    SELECT artist_id FROM artists UNION ALL SELECT artist_id FROM songs
), merged AS (
    SELECT artist_id, name, false AS is_new FROM artists
    UNION ALL
    SELECT (SELECT coalesce(max(artist_id), 0) FROM used) + row_number() OVER (ORDER BY debut),
           name, true
    FROM charted ANTI JOIN artists USING (name)
)
SELECT artist_id, name, is_new, coalesce(entries, 0) AS entries
FROM merged LEFT JOIN charted USING (name)
