WITH
pl AS (SELECT unnest(list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: replace(x, '"', ''))) AS word FROM articles WHERE replace(source, '"', '') = 'Gazeta_Codzienna'),
pc AS (SELECT word, count(*) AS n FROM pl GROUP BY word),
p AS (SELECT word, n / (SELECT count(*)::DOUBLE FROM pc) AS p FROM pc),
ql AS (SELECT unnest(string_split(replace(text, '"', ''), ' ')) AS word FROM articles WHERE replace(source, '"', '') = 'Dziennik_Krajowy'),
qc AS (SELECT word, count(*) AS n FROM ql GROUP BY word),
q AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM qc) AS q FROM qc)
SELECT 'Gazeta_Codzienna' AS source_p, 'Dziennik_Krajowy' AS source_q,
       (SELECT sum(p * ln(p / q)) FROM p JOIN q USING (word)) AS dkl
