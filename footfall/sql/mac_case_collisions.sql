-- Normal address forms held by two or more raw spellings among non-side-car sightings.
WITH s AS (
    SELECT mac, regexp_replace(lower(regexp_replace(mac, '^\s+|\s+$', '', 'g')), '[:.\-]', '', 'g') AS normal_mac
    FROM sightings WHERE NOT suffix(src_path, 'metadata') AND mac IS NOT NULL
)
SELECT normal_mac, count(DISTINCT mac) AS variants, count(*) AS rows
FROM s GROUP BY normal_mac HAVING count(DISTINCT mac) >= 2
