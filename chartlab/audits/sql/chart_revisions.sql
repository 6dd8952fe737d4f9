WITH places AS (
    SELECT chart, chart_date, fetched_at, page_id, title, artist, min(rank) AS rank
    FROM {{complete_entries}}
    GROUP BY ALL
), revisions AS (
    SELECT page_id, chart, chart_date,
           lag(page_id) OVER (PARTITION BY chart, chart_date ORDER BY fetched_at, page_id)
               AS previous_page_id
    FROM places
    GROUP BY chart, chart_date, fetched_at, page_id
    QUALIFY previous_page_id IS NOT NULL
), earlier AS (
    SELECT revisions.page_id, title, artist, rank AS old_rank
    FROM revisions JOIN places ON places.page_id = previous_page_id
), later AS (
    SELECT page_id, title, artist, rank AS new_rank FROM places
)
SELECT page_id, title, artist, chart, chart_date, previous_page_id,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old_rank, new_rank
FROM earlier FULL JOIN later USING (page_id, title, artist) JOIN revisions USING (page_id)
WHERE old_rank IS DISTINCT FROM new_rank
