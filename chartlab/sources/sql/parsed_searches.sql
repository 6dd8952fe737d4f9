-- Each search response once, with its outcome and the fields of its first item.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM search_responses
), judged AS (
    SELECT response_id, query, fetched_at,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_array_length(document, '$.tracks.items'), 0) = 0 THEN 'not_found'
                WHEN (document ->> '$.tracks.items[0].id') IS NULL
                  OR (document ->> '$.tracks.items[0].album.id') IS NULL THEN 'incomplete'
                ELSE 'hit' END AS outcome,
           CASE WHEN outcome = 'hit' THEN json_extract(document, '$.tracks.items[0]') END AS item
    FROM documents
)
SELECT response_id, query, fetched_at, outcome,
       item ->> '$.id' AS spotify_track_id,
       item ->> '$.name' AS track_name,
       item ->> '$.album.id' AS spotify_album_id,
       item ->> '$.album.name' AS album_name,
       CASE WHEN json_type(item, '$.popularity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.popularity' AS BIGINT) END AS spotify_track_popularity,
       CASE WHEN json_type(item, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.duration_ms' AS BIGINT) END AS spotify_duration_ms,
       CASE WHEN json_extract(item, '$.explicit')::VARCHAR = 'true' THEN 1
            WHEN outcome = 'hit' THEN 0 END::BIGINT AS spotify_explicit,
       CASE WHEN regexp_full_match(left(item ->> '$.album.release_date', 4), '[0-9]+')
            THEN left(item ->> '$.album.release_date', 4)::BIGINT END AS spotify_release_year,
       item ->> '$.artists[*].name' AS artist_names
FROM judged
