WITH weekly AS {{weekly_chart}}, calendar AS (
    SELECT chart, chart_date,
           lead(chart_date) OVER (PARTITION BY chart ORDER BY chart_date) AS next_date
    FROM weekly
    GROUP BY chart, chart_date
), carried AS (
    SELECT chart, next_date AS chart_date, title, artist, rank AS previous_rank
    FROM weekly JOIN calendar USING (chart, chart_date)
    WHERE next_date IS NOT NULL
)
SELECT chart, chart_date, title, artist, rank, previous_rank,
       previous_rank - rank AS places_gained,
       CASE WHEN places_gained > 0 THEN 'up'
            WHEN places_gained < 0 THEN 'down'
            WHEN places_gained = 0 THEN 'same'
            WHEN rank IS NULL THEN 'out'
            WHEN chart_date > min(chart_date) OVER (PARTITION BY chart, title, artist)
            THEN 're_entry'
            ELSE 'new' END AS movement
FROM weekly FULL JOIN carried USING (chart, chart_date, title, artist)
