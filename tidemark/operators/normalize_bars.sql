-- Vendor bars with ticker, local date and the download's close column.
-- NaN is tested through its text: DuckDB folds isnan() to false from Parquet statistics, which omit NaN.
WITH norm AS (
  SELECT b.request_id, v.batch_id, upper(regexp_replace(b.symbol, '^\s+|\s+$', '', 'g')) AS Ticker,
         CAST(v.bar_time AS DATE) AS Date, v.bar_time,
         CASE WHEN list_contains(string_split(b.vendor_columns, ','), 'Close') THEN
                CASE WHEN (CAST(v.close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.close END
              ELSE CASE WHEN (CAST(v.adj_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.adj_close END END AS Close
  FROM vendor_bars v JOIN fetch_batches b ON v.batch_id = b.batch_id
)
SELECT request_id, batch_id, Ticker, Date, bar_time, Close FROM norm
