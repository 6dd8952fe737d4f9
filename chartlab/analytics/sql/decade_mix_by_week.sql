SELECT chart_date, coalesce({{release_decade}}, -1) AS decade,
       count(*) AS places,
       count(*) FILTER (spotify_explicit = 1) AS explicit_places,
       100e0 * count(*) / sum(count(*)) OVER (PARTITION BY chart_date) AS share_pct
FROM {{weekly_chart}} AS weekly LEFT JOIN {{named_songs}} USING (title, artist)
WHERE weekly.rank <= 100
GROUP BY chart_date, decade
