SELECT * FROM (WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), cc AS (SELECT word, count(*) AS n FROM labelled GROUP BY word), sdist AS (
  SELECT sc.source, sc.word, sc.n / t.tot AS p
    FROM sc JOIN (SELECT source, sum(n)::DOUBLE AS tot FROM sc GROUP BY source) t USING (source)
), cdist AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM cc) AS q FROM cc)
SELECT s.source AS source_p, 'corpus' AS source_q, sum(s.p * ln(s.p / c.q)) AS dkl,
       count(*)::BIGINT AS shared_words, sum(s.p) AS shared_mass
  FROM sdist s JOIN cdist c USING (word)
 GROUP BY s.source)
UNION ALL
SELECT * FROM (WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), sdist AS (
  SELECT sc.source, sc.word, sc.n / t.tot AS p
    FROM sc JOIN (SELECT source, sum(n)::DOUBLE AS tot FROM sc GROUP BY source) t USING (source)
),
j AS (
  SELECT sum(p.p * ln(p.p / q.p)) AS dkl, count(*) AS shared_words, sum(p.p) AS shared_mass
    FROM sdist p JOIN sdist q ON p.word = q.word
   WHERE p.source = 'Gazeta_Codzienna' AND q.source = 'Dziennik_Krajowy'
)
SELECT 'Gazeta_Codzienna' AS source_p, 'Dziennik_Krajowy' AS source_q,
       CASE WHEN shared_words > 0 THEN dkl END AS dkl, shared_words::BIGINT AS shared_words,
       coalesce(shared_mass, 0.0) AS shared_mass
  FROM j)
