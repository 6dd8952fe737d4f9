WITH leaders AS {{artist_playcounts}}, ordered AS (
    SELECT 'numeric' AS ordering, * FROM leaders
    UNION ALL
    SELECT 'text', (row_number() OVER (ORDER BY total_playcount::VARCHAR DESC, position))::INT,
           artist, total_playcount
    FROM leaders
)
SELECT *,
       100e0 * total_playcount / nullif(sum(total_playcount) OVER (PARTITION BY ordering), 0)
           AS share_pct
FROM ordered
WHERE position <= 10
