WITH hits AS (
    SELECT * FROM {{parsed_searches}}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY query) AND outcome = 'hit'
), credited AS (
    SELECT response_id, list(lower({{lead_name}})) AS names
    FROM (SELECT response_id, unnest(artist_names) AS raw_artist FROM hits)
    GROUP BY response_id
)
SELECT song_id, response_id, track_name,
       CASE WHEN track_name = title THEN 'exact'
            WHEN lower(track_name) = lower(title) THEN 'case'
            WHEN starts_with(lower(track_name), lower(title)) THEN 'prefix'
            ELSE 'different' END AS title_match,
       coalesce(list_contains(names, lower(artist)), false) AS artist_match
FROM {{named_songs}} JOIN hits USING (query) LEFT JOIN credited USING (response_id)
