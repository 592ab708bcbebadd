-- The ten smallest non-null device addresses over all visits.
WITH {{visits}}
SELECT mac FROM visits WHERE mac IS NOT NULL ORDER BY mac LIMIT 10
