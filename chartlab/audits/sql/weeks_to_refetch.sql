WITH pages AS (
    SELECT chart, chart_date, fetched_at, page_id, max(pos) + 1 AS listed
    FROM chart_entries SEMI JOIN {{complete_entries}} USING (page_id)
    GROUP BY ALL
), weeks AS (
    SELECT chart, chart_date, last(listed ORDER BY fetched_at, page_id) AS newest,
           max(listed) AS longest
    FROM pages
    GROUP BY chart, chart_date
), compared AS (
    SELECT *,
           median(longest) OVER (calendar ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS usual,
           lead(chart_date) OVER calendar - chart_date AS days_to_next
    FROM weeks
    WINDOW calendar AS (PARTITION BY chart ORDER BY chart_date)
)
SELECT chart, chart_date, 'cut_off' AS reason
FROM compared
WHERE 10 * newest < 9 * greatest(longest, usual)
UNION ALL
SELECT chart, chart_date + unnest(generate_series(7, days_to_next - 7, 7))::INT, 'missing'
FROM compared
