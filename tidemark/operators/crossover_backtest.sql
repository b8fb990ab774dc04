-- Returns of holding a ticker only after rows with MA_10 above MA_30 (compare with a tolerance).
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
averages AS (
  SELECT Ticker, Close, row_number() OVER w AS k, Close / lag(Close) OVER w AS step,
         avg(Close) OVER (PARTITION BY Ticker ORDER BY Date, Close ROWS 9 PRECEDING) AS short,
         avg(Close) OVER (PARTITION BY Ticker ORDER BY Date, Close ROWS 29 PRECEDING) AS long
  FROM prices WHERE Close > 0 WINDOW w AS (PARTITION BY Ticker ORDER BY Date, Close)
),
signals AS (
  SELECT *, k > 30 AND coalesce(lag(short - long > 1e-9 * greatest(short, long)) OVER (PARTITION BY Ticker ORDER BY k), false) AS held FROM averages
),
entries AS (SELECT *, held AND NOT lag(held) OVER (PARTITION BY Ticker ORDER BY k) AS entered FROM signals)
SELECT Ticker, CASE WHEN count(*) > 30 THEN coalesce(product(step) FILTER (held), 1) - 1 END AS Strategy_Return,
       CASE WHEN count(*) > 30 THEN product(step) FILTER (k > 30) - 1 END AS Hold_Return,
       count(*) FILTER (held) AS Held_Rows, count(*) FILTER (entered) AS Entries
FROM entries GROUP BY Ticker
