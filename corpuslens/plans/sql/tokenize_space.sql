SELECT doc_id, ingested_at, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word
  FROM (SELECT doc_id, timezone('UTC', ingested_at) AS ingested_at, string_split(replace(text, '"', ''), ' ') AS t FROM articles)
