SELECT * EXCLUDE (fetched_at) FROM {{parsed_stats}}
