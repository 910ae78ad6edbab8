WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word),
v AS (SELECT source, count(*) AS n FROM sc GROUP BY source),
pairs AS (SELECT a.source AS source_a, b.source AS source_b, a.n AS na, b.n AS nb FROM v a, v b WHERE a.source < b.source),
shared AS (
  SELECT a.source AS source_a, b.source AS source_b, count(*) AS k
    FROM sc a JOIN sc b ON a.word = b.word AND a.source < b.source GROUP BY ALL
)
SELECT source_a, source_b, coalesce(k, 0)::BIGINT AS shared_words, (na + nb - coalesce(k, 0))::BIGINT AS union_words,
       coalesce(k, 0) / (na + nb - coalesce(k, 0))::DOUBLE AS jaccard
  FROM pairs LEFT JOIN shared USING (source_a, source_b)
