WITH ranked AS (
  SELECT doc_id, pub_date, title, text, source, timezone('UTC', ingested_at) AS ingested_at,
         row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) AS rn,
         count(DISTINCT ingested_at) OVER (PARTITION BY doc_id) AS version_count
    FROM articles
)
SELECT doc_id, pub_date, title, text, source, ingested_at, version_count::BIGINT AS version_count
  FROM ranked WHERE rn = 1
