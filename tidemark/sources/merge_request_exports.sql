-- The most recently exported row per request number.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) AS rn FROM service_requests
) WHERE rn = 1
