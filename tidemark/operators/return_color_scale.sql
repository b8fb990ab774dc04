-- Each ticker's total return on the min-median-max scale and its colour.
WITH status AS (
  SELECT file_id, path, names, CASE WHEN contains(path, '/') THEN 'subfolder' WHEN NOT suffix(lower(path), '.csv') THEN 'not_csv' WHEN header IS NULL THEN 'empty' WHEN NOT (list_contains(names, 'Date') AND list_contains(names, 'Ticker') AND list_contains(names, 'Close')) THEN 'missing_columns' ELSE 'read' END AS status
  FROM (SELECT file_id, path, header, CASE WHEN header IS NOT NULL THEN list_transform(string_split(header, ','), lambda n: array_to_string(list_transform(string_split(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), ''), lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), '')[i - 1], '^\p{L}$') THEN upper(ch) ELSE ch END), '')) END AS names FROM price_files)
),
readable AS (
  SELECT file_id, list_position(names, 'Date') AS dp, list_position(names, 'Ticker') AS tp,
         list_position(names, 'Close') AS cp
  FROM status WHERE status = 'read'
),
parsed AS (
  SELECT l.file_id, l.line_no,
         COALESCE(CASE WHEN regexp_extract(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1) <> '' THEN CAST(try_strptime(regexp_extract(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '\d{8}') THEN CAST(try_strptime(regexp_replace(l.fields[r.dp], '^\s+|\s+$', '', 'g'), '%Y%m%d') AS DATE) END) AS Date,
         CASE WHEN l.fields[r.tp] IS NULL OR l.fields[r.tp] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'nan' ELSE l.fields[r.tp] END AS Ticker,
         CASE WHEN regexp_full_match(regexp_replace(l.fields[r.cp], '^\s+|\s+$', '', 'g'), '[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace(l.fields[r.cp], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(l.fields[r.cp], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Close
  FROM price_lines l JOIN readable r ON l.file_id = r.file_id
),
prices AS (
  SELECT file_id, line_no, Date, Ticker, Close FROM parsed WHERE Date IS NOT NULL AND Close IS NOT NULL
),
m1 AS (
  SELECT Ticker, Close, row_number() OVER w AS rn,
         Close / NULLIF(lag(Close) OVER w, 0) - 1 AS Pct_Change,
         Close / NULLIF(lag(Close, 5) OVER w, 0) - 1 AS ret5
  FROM prices WINDOW w AS (PARTITION BY Ticker ORDER BY Date, Close)
),
m2 AS (
  SELECT *, CASE WHEN count(Pct_Change) OVER (PARTITION BY Ticker ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
                 THEN stddev_samp(Pct_Change) OVER (PARTITION BY Ticker ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) * sqrt(252) END AS Vol_10
  FROM m1
),
summary AS (
SELECT Ticker,
       CASE WHEN count(*) >= 2 THEN arg_max(Close, rn) / NULLIF(arg_min(Close, rn), 0) - 1 END AS Total_Return,
       arg_max(ret5, rn) AS Return_5D,
       arg_max(Vol_10, rn) FILTER (WHERE Vol_10 IS NOT NULL) AS Vol_10,
       arg_max(Close, rn) AS Last_Close
FROM m2 GROUP BY Ticker
),
present AS (
  SELECT Total_Return, row_number() OVER (ORDER BY Total_Return) AS p, count(*) OVER () AS n
  FROM summary WHERE Total_Return IS NOT NULL
),
stats AS (
  SELECT (SELECT min(Total_Return) FROM present) AS lo,
         (SELECT avg(Total_Return) FROM present WHERE p = floor((n + 1) / 2) OR p = ceil((n + 1) / 2)) AS mid,
         (SELECT max(Total_Return) FROM present) AS hi
),
positioned AS (
  SELECT s.Ticker, s.Total_Return,
         CASE WHEN s.Total_Return IS NULL THEN NULL
              WHEN s.Total_Return = st.mid THEN 0.5
              WHEN s.Total_Return < st.mid THEN 0.5 * ((s.Total_Return - st.lo) / NULLIF(st.mid - st.lo, 0))
              ELSE 0.5 + 0.5 * ((s.Total_Return - st.mid) / NULLIF(st.hi - st.mid, 0)) END AS Position
  FROM summary s CROSS JOIN stats st
)
SELECT Ticker, Total_Return, Position,
       CASE WHEN Position IS NOT NULL AND NOT isnan(Position) THEN lpad(upper(to_hex(CAST(floor(CASE WHEN Position <= 0.5 THEN 248.0 + 7.0 * (Position / 0.5) ELSE 255.0 + -156.0 * ((Position - 0.5) / 0.5) END + 0.5) AS INTEGER))), 2, '0') || lpad(upper(to_hex(CAST(floor(CASE WHEN Position <= 0.5 THEN 105.0 + 130.0 * (Position / 0.5) ELSE 235.0 + -45.0 * ((Position - 0.5) / 0.5) END + 0.5) AS INTEGER))), 2, '0') || lpad(upper(to_hex(CAST(floor(CASE WHEN Position <= 0.5 THEN 107.0 + 25.0 * (Position / 0.5) ELSE 132.0 + -9.0 * ((Position - 0.5) / 0.5) END + 0.5) AS INTEGER))), 2, '0') END AS Color
FROM positioned
