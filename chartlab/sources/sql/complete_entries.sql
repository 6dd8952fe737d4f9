-- The complete archived entries with their main artist. Repeated rows are kept.
SELECT *
FROM chart_entries JOIN {{main_artist}} USING (raw_artist)
WHERE rank > 0 AND title <> '' AND raw_artist <> ''
