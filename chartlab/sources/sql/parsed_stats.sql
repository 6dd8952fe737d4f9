-- Each statistics response once, with its outcome and counts.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM stats_responses
), counted AS (
    SELECT *,
           [CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT) END
            FOR text IN [document ->> '$.track.listeners', document ->> '$.track.playcount']
           ] AS counts
    FROM documents
)
SELECT response_id, artist, title, fetched_at,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.track') IS DISTINCT FROM 'OBJECT' THEN 'not_found'
            WHEN counts[1] IS NULL OR counts[2] IS NULL THEN 'incomplete'
            ELSE 'hit' END AS outcome,
       CASE WHEN outcome = 'hit' THEN counts[1] END AS listeners,
       CASE WHEN outcome = 'hit' THEN counts[2] END AS playcount
FROM counted
