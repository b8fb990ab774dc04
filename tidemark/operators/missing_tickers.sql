-- Requested tickers none of whose downloads returned a bar.
WITH watchlist AS (
  SELECT DISTINCT request_id, upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) AS Ticker
  FROM (SELECT request_id, unnest(string_split(tickers, ',')) AS e FROM refresh_requests)
  WHERE upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) <> ''
),
full_batches AS (
  SELECT batch_id, request_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS Ticker, fetched_at
  FROM fetch_batches WHERE batch_id IN (SELECT batch_id FROM vendor_bars)
)
SELECT w.request_id, w.Ticker FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM full_batches f WHERE f.request_id = w.request_id AND f.Ticker = w.Ticker)
