-- Peak season, busiest boroughs and median response time of the five most frequent complaint types.
WITH merged AS (
  SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) = 1
),
requests AS (
  SELECT try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created, try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed, complaint_type, borough
  FROM merged
  WHERE created_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND complaint_type NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND borough NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND status NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
top AS (
  SELECT complaint_type, count(*) AS n, median(date_diff('second', created, closed)) FILTER (closed >= created) / 3600 AS hours
  FROM requests GROUP BY complaint_type ORDER BY n DESC, complaint_type LIMIT 5
),
runs AS (
  SELECT complaint_type, m, count(*) AS n FROM requests, range(1, 13) months(m)
  WHERE (month(created) - m + 12) % 12 < 3 GROUP BY complaint_type, m
  QUALIFY row_number() OVER (PARTITION BY complaint_type ORDER BY n DESC, m) = 1
),
boroughs AS (
  SELECT complaint_type, borough, row_number() OVER (PARTITION BY complaint_type ORDER BY count(*) DESC, borough) AS place
  FROM requests GROUP BY complaint_type, borough
)
SELECT t.complaint_type AS Complaint_Type, t.n AS Requests, CAST(r.m AS INTEGER) AS Peak_Month, r.n / t.n AS Peak_Share,
       a.borough AS Top_Borough, b.borough AS Second_Borough, t.hours AS Median_Hours
FROM top t JOIN runs r ON r.complaint_type = t.complaint_type
JOIN boroughs a ON a.complaint_type = t.complaint_type AND a.place = 1
LEFT JOIN boroughs b ON b.complaint_type = t.complaint_type AND b.place = 2
