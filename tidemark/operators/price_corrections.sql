-- Dates whose stored close the latest refresh adds, removes or changes.
-- NaN is tested through its text: DuckDB folds isnan() to false from Parquet statistics, which omit NaN.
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
watchlist AS (
  SELECT DISTINCT request_id, upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) AS Ticker
  FROM (SELECT request_id, unnest(string_split(tickers, ',')) AS e FROM refresh_requests)
  WHERE upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) <> ''
),
norm AS (
  SELECT b.request_id, v.batch_id, upper(regexp_replace(b.symbol, '^\s+|\s+$', '', 'g')) AS Ticker,
         CAST(v.bar_time AS DATE) AS Date, v.bar_time,
         CASE WHEN list_contains(string_split(b.vendor_columns, ','), 'Close') THEN
                CASE WHEN (CAST(v.close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.close END
              ELSE CASE WHEN (CAST(v.adj_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.adj_close END END AS Close
  FROM vendor_bars v JOIN fetch_batches b ON v.batch_id = b.batch_id
),
full_batches AS (
  SELECT batch_id, request_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS Ticker, fetched_at
  FROM fetch_batches WHERE batch_id IN (SELECT batch_id FROM vendor_bars)
),
counting AS (
  SELECT f.request_id, f.Ticker, arg_max(f.batch_id, (f.fetched_at, f.batch_id)) AS batch_id
  FROM full_batches f JOIN watchlist w ON f.request_id = w.request_id AND f.Ticker = w.Ticker
  GROUP BY f.request_id, f.Ticker
),
kept AS (SELECT n.* FROM norm n WHERE n.batch_id IN (SELECT batch_id FROM counting)),
in_period AS (
  SELECT k.* FROM kept k JOIN refresh_requests r ON k.request_id = r.request_id
  WHERE k.Date <= CAST(r.requested_at AS DATE)
    AND (r.lookback_period = 'max' OR k.Date > CAST(r.requested_at AS DATE) - (CASE r.lookback_period
         WHEN '1mo' THEN 1 WHEN '3mo' THEN 3 WHEN '6mo' THEN 6 WHEN '1y' THEN 12 WHEN '2y' THEN 24 END) * INTERVAL 1 MONTH)
),
missing AS (
  SELECT w.request_id, w.Ticker FROM watchlist w
  WHERE NOT EXISTS (SELECT 1 FROM full_batches f WHERE f.request_id = w.request_id AND f.Ticker = w.Ticker)
),
fetched AS (SELECT request_id, Ticker FROM watchlist EXCEPT SELECT request_id, Ticker FROM missing),
written AS (
  SELECT p.request_id, p.Ticker,
         CAST(CASE r.bar_interval WHEN '1wk' THEN date_trunc('week', p.Date) WHEN '1mo' THEN date_trunc('month', p.Date) ELSE p.Date END AS DATE) AS Date,
         arg_max(p.Close, p.bar_time) AS Close
  FROM in_period p JOIN refresh_requests r ON p.request_id = r.request_id
  WHERE p.Close IS NOT NULL
  GROUP BY ALL
),
latest AS (SELECT arg_max(request_id, (requested_at, request_id)) AS request_id FROM refresh_requests),
lf AS (SELECT Ticker FROM fetched WHERE request_id = (SELECT request_id FROM latest)),
old AS (SELECT Ticker, Date, max(Close) AS Old_Close FROM prices WHERE Ticker IN (SELECT Ticker FROM lf) GROUP BY Ticker, Date),
new AS (SELECT Ticker, Date, Close AS New_Close FROM written WHERE request_id = (SELECT request_id FROM latest) AND Ticker IN (SELECT Ticker FROM lf)),
j AS (SELECT COALESCE(o.Ticker, n.Ticker) AS Ticker, COALESCE(o.Date, n.Date) AS Date, o.Old_Close, n.New_Close
      FROM old o FULL OUTER JOIN new n ON o.Ticker = n.Ticker AND o.Date = n.Date)
SELECT Ticker, Date, Old_Close, New_Close,
       CASE WHEN Old_Close IS NULL THEN 'added' WHEN New_Close IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM j WHERE Old_Close IS NULL OR New_Close IS NULL OR Old_Close <> New_Close
