SELECT artist, count(*) AS entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM {{complete_entries}}
GROUP BY artist
QUALIFY entries * 500 >= total_entries
