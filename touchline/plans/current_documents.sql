SELECT run_id, source, page, c.doc_id, c.league, c.season, c.snapshot, (
           SELECT count(*) FROM fetches f
           WHERE f.run_id = c.run_id AND f.source = c.source AND f.page IS NOT DISTINCT FROM c.page
       ) AS attempts
FROM usable_fetches c
WHERE is_current
