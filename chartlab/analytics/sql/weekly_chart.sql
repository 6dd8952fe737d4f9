SELECT chart, chart_date, title, artist, min(rank) AS rank, page_id
FROM {{complete_entries}}
GROUP BY chart, chart_date, fetched_at, page_id, title, artist
QUALIFY rank() OVER (PARTITION BY chart, chart_date ORDER BY fetched_at DESC, page_id DESC) = 1
