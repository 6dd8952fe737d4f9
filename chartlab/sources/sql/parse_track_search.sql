SELECT * EXCLUDE (query, fetched_at, artist_names) FROM {{parsed_searches}}
