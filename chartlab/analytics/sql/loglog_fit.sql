SELECT CASE WHEN min(listeners) < max(listeners) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(listeners) < max(listeners) THEN regr_intercept(y, x) END AS intercept,
       count(*) AS n
FROM {{scatter_points}}
