SELECT 'appearances' AS figure, artist AS item, position::DOUBLE AS x, frequency::DOUBLE AS y
FROM {{artist_frequency_series}}
UNION ALL
SELECT 'play_share', artist, position, share_pct FROM {{artist_play_share}}
WHERE ordering = 'numeric'
UNION ALL
SELECT 'scatter', song_id::VARCHAR, listeners, playcount FROM {{trend_playcount}}
UNION ALL
SELECT 'trend', song_id::VARCHAR, listeners, fitted_playcount FROM {{trend_playcount}}
UNION ALL
SELECT 'explicit', label, spotify_explicit, avg_popularity FROM {{popularity_by_explicit}}
UNION ALL
SELECT 'decades', decade::VARCHAR, decade, songs FROM {{songs_by_decade}}
