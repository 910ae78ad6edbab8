WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), cc AS (SELECT word, count(*) AS n FROM labelled GROUP BY word), sdist AS (
  SELECT sc.source, sc.word, sc.n / t.tot AS p
    FROM sc JOIN (SELECT source, sum(n)::DOUBLE AS tot FROM sc GROUP BY source) t USING (source)
), cdist AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM cc) AS q FROM cc), shares AS (
  SELECT s.source, s.word, s.p, c.q, s.p * ln(s.p / c.q) AS contribution FROM sdist s JOIN cdist c USING (word) WHERE s.p > c.q
)
SELECT source, position, word, p AS prob, q AS corpus_prob, contribution FROM (
  SELECT *, (row_number() OVER (PARTITION BY source ORDER BY contribution DESC, word))::INTEGER AS position FROM shares)
 WHERE position <= 10
