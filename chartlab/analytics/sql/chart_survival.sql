WITH places AS (
    SELECT *, dense_rank() OVER (PARTITION BY chart ORDER BY chart_date) AS issue,
           max(chart_date) OVER (PARTITION BY chart) AS last_date
    FROM {{weekly_chart}}
), marked AS (
    SELECT *, issue - row_number() OVER (PARTITION BY chart, title, artist ORDER BY issue) AS stay
    FROM places
), stays AS (
    SELECT chart, (max(chart_date) - min(chart_date)) // 7 + 1 AS weeks,
           max(chart_date) < max(last_date) AS has_ended
    FROM marked
    GROUP BY chart, title, artist, stay
    HAVING min(issue) > 1
), observed AS (
    SELECT chart, week, count(*) AS at_risk, count(*) FILTER (has_ended AND week = weeks) AS ended
    FROM (SELECT *, unnest(generate_series(1, weeks)) AS week FROM stays)
    GROUP BY chart, week
)
SELECT *, 100 * product(1 - ended / at_risk) OVER (PARTITION BY chart ORDER BY week)
              AS surviving_pct
FROM observed
