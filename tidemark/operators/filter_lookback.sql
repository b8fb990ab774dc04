-- Counting bars inside each request's trailing period.
-- NaN is tested through its text: DuckDB folds isnan() to false from Parquet statistics, which omit NaN.
WITH watchlist AS (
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
)
SELECT request_id, batch_id, Ticker, Date, bar_time, Close FROM in_period
