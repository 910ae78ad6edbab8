WITH labelled AS (SELECT replace(source, '"', '') AS source, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles), sc AS (SELECT source, word, count(*) AS n FROM labelled WHERE source IS NOT NULL GROUP BY source, word)
SELECT word,
       sum(CASE WHEN source = 'Gazeta_Codzienna' THEN n ELSE 0 END)::BIGINT AS "Gazeta_Codzienna",
       sum(CASE WHEN source = 'Dziennik_Krajowy' THEN n ELSE 0 END)::BIGINT AS "Dziennik_Krajowy",
       sum(CASE WHEN source = 'Ekspres_Miejski' THEN n ELSE 0 END)::BIGINT AS "Ekspres_Miejski"
  FROM sc WHERE source IN ('Gazeta_Codzienna', 'Dziennik_Krajowy', 'Ekspres_Miejski') GROUP BY word
