SELECT source, pub_date, count(*)::BIGINT AS articles, sum(coalesce(len(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0))::BIGINT AS tokens,
       count(DISTINCT doc_id)::BIGINT AS distinct_docs
  FROM (SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles) WHERE source IS NOT NULL AND pub_date IS NOT NULL
 GROUP BY source, pub_date
