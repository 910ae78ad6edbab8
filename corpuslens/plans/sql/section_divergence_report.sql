WITH labelled AS (
  SELECT replace(a.source, '"', '') AS source, s.section, unnest(regexp_extract_all(replace(a.text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
    FROM articles a LEFT JOIN article_sections s ON a.doc_id = s.doc_id
), sc AS (
  SELECT source, section, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY ALL
), cc AS (
  SELECT section, word, count(*) AS n FROM labelled GROUP BY ALL
), st AS (
  SELECT source, section, sum(n)::DOUBLE AS n, sum(sum(n)) OVER (PARTITION BY source)::DOUBLE AS total FROM sc GROUP BY source, section
), ct AS (
  SELECT section, sum(n)::DOUBLE AS n, sum(sum(n)) OVER ()::DOUBLE AS total FROM cc GROUP BY section
), wording AS (
  SELECT sc.source, sc.section, sum(sc.n / st.n * ln((sc.n / st.n) / (cc.n / ct.n))) AS kl
    FROM sc JOIN st ON sc.source = st.source AND sc.section IS NOT DISTINCT FROM st.section
    JOIN cc ON sc.word = cc.word AND sc.section IS NOT DISTINCT FROM cc.section
    JOIN ct ON sc.section IS NOT DISTINCT FROM ct.section
   GROUP BY sc.source, sc.section
)
SELECT st.source, st.section, st.n::BIGINT AS tokens, st.n / st.total AS share, ct.n / ct.total AS corpus_share,
       st.n / st.total * ln((st.n / st.total) / (ct.n / ct.total)) AS mix_part, st.n / st.total * w.kl AS wording_part
  FROM st JOIN ct ON st.section IS NOT DISTINCT FROM ct.section
  JOIN wording w ON st.source = w.source AND st.section IS NOT DISTINCT FROM w.section
