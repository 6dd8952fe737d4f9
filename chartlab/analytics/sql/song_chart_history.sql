WITH steps AS (
    SELECT *, chart_date - lag(chart_date) OVER run IS DISTINCT FROM 7 AS restarts
    FROM {{weekly_chart}}
    WINDOW run AS (PARTITION BY chart, title, artist ORDER BY chart_date)
), streaks AS (
    SELECT *, count_if(restarts) OVER (PARTITION BY chart, title, artist ORDER BY chart_date)
                  AS streak
    FROM steps
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY chart, title, artist, streak) AS streak_weeks FROM streaks
)
SELECT chart, title, artist,
       min(chart_date) AS first_date,
       max(chart_date) AS last_date,
       arg_min(rank, chart_date) AS debut_rank,
       min(rank) AS peak_rank,
       first(chart_date ORDER BY rank, chart_date) AS peak_date,
       count(*) AS weeks,
       count(*) FILTER (rank <= 10) AS top10_weeks,
       max(streak_weeks) AS longest_streak
FROM sized
GROUP BY chart, title, artist
