-- Both services' outcomes per day.
WITH outcomes AS (
    SELECT 'stats' AS service, fetched_at, outcome FROM {{parsed_stats}}
    UNION ALL
    SELECT 'search', fetched_at, outcome FROM {{parsed_searches}}
)
SELECT service, fetched_at::DATE AS fetch_date,
       count(*) AS responses,
       count(*) FILTER (outcome = 'hit') AS hit,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'not_found') AS not_found,
       count(*) FILTER (outcome = 'incomplete') AS incomplete,
       responses >= 5 AND 2 * failed >= responses AS outage
FROM outcomes
GROUP BY service, fetch_date
