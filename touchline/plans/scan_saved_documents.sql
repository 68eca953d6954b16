SELECT source, doc_id, run_id, league, season, snapshot, page, strlen(body) AS n_bytes, sha256(body) AS sha256
FROM fetches
WHERE body <> ''
