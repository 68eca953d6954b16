SELECT run_id, snapshot, (row_no - 1)::INT AS record_idx, field,
       record ->> ('/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value
FROM season_rows
JOIN (SELECT DISTINCT doc_id, unnest(json_keys(record)) AS field FROM season_rows) USING (doc_id)
WHERE league = 'EPL' AND season = 2021
