-- Distinct normalised tickers per refresh request.
WITH watchlist AS (
  SELECT DISTINCT request_id, upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) AS Ticker
  FROM (SELECT request_id, unnest(string_split(tickers, ',')) AS e FROM refresh_requests)
  WHERE upper(regexp_replace(e, '^\s+|\s+$', '', 'g')) <> ''
)
SELECT request_id, Ticker FROM watchlist
