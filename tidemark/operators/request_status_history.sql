-- Periods of unchanged status per request, from its exports in time order.
WITH exports AS (
  SELECT DISTINCT unique_key, exported_at, CASE WHEN status NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN status END AS status
  FROM service_requests
),
changes AS (
  SELECT *, lag(status) OVER w AS before, row_number() OVER w AS place
  FROM exports WINDOW w AS (PARTITION BY unique_key ORDER BY exported_at)
)
SELECT unique_key, status AS Status, exported_at AS Valid_From, lead(exported_at) OVER (PARTITION BY unique_key ORDER BY exported_at) AS Valid_To
FROM changes WHERE place = 1 OR status IS DISTINCT FROM before
