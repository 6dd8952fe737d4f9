-- The songs whose artist is stored, with that name and their search query.
SELECT songs.*, name AS artist, 'track:' || title || ' artist:' || name AS query
FROM songs JOIN artists USING (artist_id)
