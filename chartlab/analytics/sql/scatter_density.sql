SELECT floor(10 * x)::INT AS listeners_bin, floor(10 * y)::INT AS playcount_bin,
       count(*) AS points, sum(playcount)::BIGINT AS total_playcount
FROM {{scatter_points}}
GROUP BY listeners_bin, playcount_bin
