-- Requests opened and closed per month, and the balance of both so far.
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
),
calendar AS (
  SELECT unnest(generate_series(date_trunc('month', min(created)), date_trunc('month', max(created)), INTERVAL 1 MONTH)) AS month FROM requests
),
monthly AS (
  SELECT month,
         (SELECT count(*) FROM requests WHERE date_trunc('month', created) = month) AS Opened,
         (SELECT count(*) FROM requests WHERE closed IS NOT NULL AND date_trunc('month', greatest(created, closed)) = month) AS Closed
  FROM calendar
)
SELECT strftime(month, '%Y-%m') AS Month, Opened, Closed,
       CAST(sum(Opened - Closed) OVER (ORDER BY month) AS BIGINT) AS Open_At_End
FROM monthly
