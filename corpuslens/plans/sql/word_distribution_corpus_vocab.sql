WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word), cc AS (SELECT word, count(*) AS n FROM labelled GROUP BY word),
papers AS (SELECT unnest(['Gazeta_Codzienna', 'Dziennik_Krajowy', 'Ekspres_Miejski']) AS source)
SELECT p.source, cc.word, coalesce(sc.n, 0) / (SELECT count(*)::DOUBLE FROM cc) AS prob
  FROM cc CROSS JOIN papers p LEFT JOIN sc ON sc.source = p.source AND sc.word = cc.word
