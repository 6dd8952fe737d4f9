SELECT artist_id, name AS artist, count(*) AS n,
       regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN min(playcount) < max(playcount) THEN corr(y, x) ** 2 END AS r_squared
FROM {{scatter_points}} JOIN artists USING (artist_id)
GROUP BY artist_id, name
HAVING count(*) >= 5 AND min(listeners) < max(listeners)
