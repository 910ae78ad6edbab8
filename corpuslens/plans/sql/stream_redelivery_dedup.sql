SELECT DISTINCT doc_id, timezone('UTC', ingested_at) AS ingested_at, pub_date, title, text, source FROM articles
