SELECT DISTINCT page_id, pos, rank, title, artist
FROM {{complete_entries}} ANTI JOIN {{named_songs}} USING (title, artist)
