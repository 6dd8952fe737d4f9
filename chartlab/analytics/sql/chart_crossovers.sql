WITH runs AS (
    SELECT *, first_date = min(first_date) OVER (PARTITION BY title, artist) AS is_origin,
           first_date = min(first_date) OVER (PARTITION BY chart) AS was_already_listed
    FROM {{song_chart_history}}
)
SELECT title, artist,
       CASE WHEN count(*) FILTER (is_origin) = 1 AND NOT bool_or(was_already_listed)
            THEN min(chart) FILTER (is_origin) END AS origin_chart,
       count(*) FILTER (is_origin) AS origin_charts,
       bool_or(was_already_listed) AS start_unknown,
       min(first_date) AS first_date,
       count(*) AS charts,
       count(*) FILTER (peak_rank <= 10) AS top10_charts,
       (max(runs.first_date) - min(runs.first_date))::INT AS days_to_spread
FROM runs
GROUP BY title, artist
HAVING count(*) > 1
