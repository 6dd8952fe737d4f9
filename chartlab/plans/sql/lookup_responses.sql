WITH pending AS {{pending_lookups}}, answers AS (
    SELECT service, song_id, response_id, outcome
    FROM pending LEFT JOIN {{parsed_stats}} USING (artist, title)
    WHERE service = 'stats'
    UNION ALL
    SELECT service, song_id, response_id, outcome
    FROM pending LEFT JOIN {{parsed_searches}} USING (query)
    WHERE service = 'search'
)
SELECT service, song_id,
       count(response_id) AS attempts,
       count(*) FILTER (outcome = 'hit') AS hits,
       max(response_id) AS last_response_id,
       coalesce(arg_max(outcome, response_id), 'no_response') AS last_outcome,
       attempts >= 3 AND hits = 0 AS stuck
FROM answers
GROUP BY service, song_id
