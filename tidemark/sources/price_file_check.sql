-- Normalised header names and read status per store file.
WITH status AS (
  SELECT file_id, path, names, CASE WHEN contains(path, '/') THEN 'subfolder' WHEN NOT suffix(lower(path), '.csv') THEN 'not_csv' WHEN header IS NULL THEN 'empty' WHEN NOT (list_contains(names, 'Date') AND list_contains(names, 'Ticker') AND list_contains(names, 'Close')) THEN 'missing_columns' ELSE 'read' END AS status
  FROM (SELECT file_id, path, header, CASE WHEN header IS NOT NULL THEN list_transform(string_split(header, ','), lambda n: array_to_string(list_transform(string_split(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), ''), lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), '')[i - 1], '^\p{L}$') THEN upper(ch) ELSE ch END), '')) END AS names FROM price_files)
)
SELECT file_id, path, names, status FROM status
