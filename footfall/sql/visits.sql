-- Parsed, non-side-car sightings and their consolidation into visits
-- (one row per store, day and device). Shared opening of the other queries.
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(first_seen, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(trim(first_seen, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%d %H:%M:%S')
        END AS fs,
        CASE WHEN regexp_full_match(trim(last_seen, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(trim(last_seen, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%d %H:%M:%S')
        END AS ls
    FROM sightings
    WHERE NOT suffix(src_path, 'metadata')
),
visits AS (
    SELECT store_id, CAST(fs AS DATE) AS dt, mac,
           min(fs) AS first_seen, max(ls) AS last_seen, min(power) AS power
    FROM parsed
    WHERE fs IS NOT NULL AND ls IS NOT NULL AND CAST(fs AS DATE) = CAST(ls AS DATE)
    GROUP BY store_id, CAST(fs AS DATE), mac
),
listed AS (
    SELECT DISTINCT store_id FROM stores WHERE listed
)
