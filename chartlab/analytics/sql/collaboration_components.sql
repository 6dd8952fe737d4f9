-- Only a name below all its partners' can be its network's smallest, so the search starts there.
WITH RECURSIVE links AS (
    SELECT unnest([artist_a, artist_b]) AS artist, unnest([artist_b, artist_a]) AS partner
    FROM {{collaboration_pairs}}
), reached(artist, origin) AS (
    SELECT artist, artist FROM links GROUP BY artist HAVING artist < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (artist)
), members AS (
    SELECT artist, min(origin) AS component FROM reached GROUP BY artist
)
SELECT artist, component, count(*) OVER (PARTITION BY component) AS component_size,
       count(*) AS partners
FROM members JOIN links USING (artist)
GROUP BY artist, component
