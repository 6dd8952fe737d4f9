-- Expression: a song's release year rounded down to a multiple of ten.
floor(spotify_release_year / 10)::BIGINT * 10
