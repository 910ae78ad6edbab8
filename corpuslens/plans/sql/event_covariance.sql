WITH calendar AS (
  SELECT id AS event_id, strptime(data, '%Y-%m-%d')::DATE AS event_date,
         CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS phase,
         id || '_' || CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS event,
         o::INTEGER AS day_offset,
         (strptime(data, '%Y-%m-%d')::DATE + o::INTEGER) AS day
    FROM event_list, range(-7, 8) r(o)
   WHERE o <> 0
),
clean AS (SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles),
matched AS (
  SELECT c.source, k.event_id, k.phase, k.event, c.text
    FROM clean c JOIN calendar k ON c.pub_date = k.day
   WHERE c.source IN ('Gazeta_Codzienna', 'Dziennik_Krajowy', 'Ekspres_Miejski')
),
ec AS (
  SELECT source, event_id, phase, event, word, count(*) AS n
    FROM (SELECT source, event_id, phase, event, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM matched)
   GROUP BY ALL
), cells AS (SELECT word, source || '__' || event AS names, sum(n) AS n FROM ec GROUP BY ALL),
nw AS (SELECT count(DISTINCT word)::HUGEINT AS n FROM cells),
grp AS (SELECT names, sum(n)::HUGEINT AS s FROM cells GROUP BY names),
g AS (SELECT a.names AS gi, b.names AS gj, sum(a.n::HUGEINT * b.n) AS g FROM cells a JOIN cells b USING (word) GROUP BY ALL)
SELECT a.names AS group_i, b.names AS group_j,
       ((coalesce(g.g, 0) * (SELECT n FROM nw) - a.s * b.s)::DOUBLE / ((SELECT n FROM nw) * (SELECT n FROM nw))::DOUBLE) + 0.0 AS cov
  FROM grp a CROSS JOIN grp b LEFT JOIN g ON g.gi = a.names AND g.gj = b.names
