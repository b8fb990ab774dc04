-- Median hours from creation to closing per complaint type.
WITH merged AS (
  SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) = 1
),
requests AS (
  SELECT try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created, try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed, complaint_type
  FROM merged
  WHERE created_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND complaint_type NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND borough NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND status NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT complaint_type AS Complaint_Type, count(*) AS Requests, count(*) FILTER (closed >= created) AS Closed,
       median(date_diff('second', created, closed)) FILTER (closed >= created) / 3600 AS Median_Hours
FROM requests GROUP BY complaint_type
