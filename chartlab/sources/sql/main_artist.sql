SELECT raw_artist, {{lead_name}} AS artist
FROM (SELECT DISTINCT raw_artist FROM chart_entries WHERE raw_artist IS NOT NULL)
