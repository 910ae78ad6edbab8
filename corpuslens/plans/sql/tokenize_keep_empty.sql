SELECT doc_id, ingested_at, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word
  FROM (SELECT doc_id, timezone('UTC', ingested_at) AS ingested_at, list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: replace(x, '"', '')) AS t FROM articles)
