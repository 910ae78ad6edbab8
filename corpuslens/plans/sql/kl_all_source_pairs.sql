WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), sdist AS (
  SELECT sc.source, sc.word, sc.n / t.tot AS p
    FROM sc JOIN (SELECT source, sum(n)::DOUBLE AS tot FROM sc GROUP BY source) t USING (source)
),
srcs AS (SELECT DISTINCT source FROM sdist),
pairs AS (SELECT a.source AS source_p, b.source AS source_q FROM srcs a, srcs b WHERE a.source <> b.source),
j AS (
  SELECT p.source AS source_p, q.source AS source_q, sum(p.p * ln(p.p / q.p)) AS dkl,
         count(*) AS shared_words, sum(p.p) AS shared_mass
    FROM sdist p JOIN sdist q ON p.word = q.word AND p.source <> q.source
   GROUP BY p.source, q.source
)
SELECT pairs.source_p, pairs.source_q, j.dkl, coalesce(j.shared_words, 0)::BIGINT AS shared_words,
       coalesce(j.shared_mass, 0.0) AS shared_mass
  FROM pairs LEFT JOIN j USING (source_p, source_q)
