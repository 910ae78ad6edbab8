WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), cc AS (SELECT word, count(*) AS n FROM labelled GROUP BY word),
rows_ AS (SELECT replace(source, '"', '') AS source, coalesce(len(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0) AS n FROM articles)
SELECT 'source' AS scope, d.source, coalesce(v.distinct_words, 0)::BIGINT AS distinct_words, d.tokens, d.documents
  FROM (SELECT source, sum(n)::BIGINT AS tokens, count(*)::BIGINT AS documents FROM rows_ WHERE source IS NOT NULL GROUP BY source) d
  LEFT JOIN (SELECT source, count(*) AS distinct_words FROM sc GROUP BY source) v USING (source)
UNION ALL
SELECT 'corpus', NULL, (SELECT count(*) FROM cc)::BIGINT, coalesce(sum(n), 0)::BIGINT, count(*)::BIGINT FROM rows_
