WITH idx AS (
  SELECT source, (row_number() OVER (PARTITION BY source ORDER BY doc_id, ingested_at) - 1)::BIGINT AS doc_index,
         doc_id, ingested_at, text
    FROM (SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles) WHERE source IS NOT NULL
), dtc AS (
  SELECT source, doc_index, word, count(*) AS n
    FROM (SELECT source, doc_index, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM idx) GROUP BY ALL
)
SELECT source, doc_index, word, n::BIGINT AS count FROM dtc
