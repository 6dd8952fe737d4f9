SELECT *, log10(listeners) AS x, log10(playcount) AS y
FROM lastfm_track_stats
WHERE listeners > 0 AND playcount > 0
