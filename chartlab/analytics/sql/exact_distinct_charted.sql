-- The true numbers of different songs and artists, which the sketches estimate.
WITH periods AS (
    SELECT *, unnest([strftime(chart_date, '%Y-%m'), strftime(chart_date, '%Y'), 'all']) AS period
    FROM {{complete_entries}}
)
SELECT period, count(DISTINCT (title, artist)) AS songs, count(DISTINCT artist) AS artists
FROM periods
GROUP BY period
