WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), cc AS (SELECT word, count(*) AS n FROM labelled GROUP BY word), cdist AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM cc) AS q FROM cc),
m AS (
  SELECT source, date_trunc('month', pub_date)::DATE AS month, word, count(*) AS n
    FROM (SELECT source, pub_date, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM (SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles)
           WHERE source IS NOT NULL AND pub_date IS NOT NULL)
   GROUP BY ALL
),
t AS (SELECT source, month, sum(n)::DOUBLE AS tot FROM m GROUP BY ALL)
SELECT m.source, m.month, sum(m.n / t.tot * ln((m.n / t.tot) / c.q)) AS dkl, t.tot::BIGINT AS tokens
  FROM m JOIN t USING (source, month) JOIN cdist c USING (word)
 GROUP BY m.source, m.month, t.tot
