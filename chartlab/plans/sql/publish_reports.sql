SELECT 'summary_stats' AS report, position, metric AS label, value FROM {{summary_stats}}
UNION ALL SELECT 'artist_playcounts', * FROM {{artist_playcounts}}
UNION ALL SELECT 'avg_artist_ranks', * FROM {{artist_avg_rank}}
UNION ALL SELECT 'artist_frequency', * FROM {{artist_frequency}}
UNION ALL SELECT 'album_frequency', position, coalesce(album, ''), frequency
          FROM {{album_frequency}}
