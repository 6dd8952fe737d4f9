SELECT artist, frequency,
       (row_number() OVER (ORDER BY frequency, artist DESC))::INT AS position,
       (row_number() OVER (ORDER BY frequency::VARCHAR, artist DESC))::INT AS text_position
FROM {{artist_frequency}}
