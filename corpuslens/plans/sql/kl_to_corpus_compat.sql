WITH
pl AS (SELECT replace(source, '"', '') AS source, unnest(list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: replace(x, '"', ''))) AS word FROM articles),
pv AS (SELECT count(DISTINCT word)::DOUBLE AS v FROM pl),
pc AS (SELECT source, word, count(*) / (SELECT v FROM pv) AS p FROM pl WHERE source IS NOT NULL GROUP BY ALL),
ql AS (SELECT unnest(string_split(replace(text, '"', ''), ' ')) AS word FROM articles),
qc AS (SELECT word, count(*) AS n FROM ql GROUP BY word),
q AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM qc) AS q FROM qc),
r AS (SELECT pc.source, sum(p * ln(p / q)) AS dkl FROM pc JOIN q USING (word) GROUP BY pc.source),
names AS (SELECT DISTINCT replace(source, '"', '') AS source FROM articles WHERE source IS NOT NULL)
SELECT names.source AS source_p, 'corpus' AS source_q, r.dkl FROM names LEFT JOIN r USING (source)
