SELECT chart, year(chart_date)::INT AS chart_year,
       (row_number() OVER (PARTITION BY chart, chart_year ORDER BY count(*) DESC, artist DESC))::INT
           AS position,
       artist, count(*) AS appearances, count(DISTINCT title) AS songs,
       min(rank) AS best_rank, avg(rank) AS avg_rank
FROM {{weekly_chart}}
WHERE rank <= 100
GROUP BY chart, chart_year, artist
QUALIFY position <= 15
