-- Expression: the main artist of raw_artist.
split_part({{normalized_credit}}, ' & ', 1)
