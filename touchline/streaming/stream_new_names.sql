SELECT league, player_name,
       first(doc_id ORDER BY fetched_at, doc_id) AS first_doc_id,
       first(snapshot ORDER BY fetched_at, doc_id) AS first_snapshot,
       count(DISTINCT doc_id) AS n_documents
FROM all_season_rows
ANTI JOIN (
    SELECT league, raw_name AS player_name
    FROM name_overrides
    WHERE source = 'season'
    QUALIFY row_number() OVER (PARTITION BY league, raw_name ORDER BY edited_at DESC, override_id DESC) = 1
        AND canonical_name IS NOT NULL
) USING (league, player_name)
WHERE player_name IS NOT NULL
GROUP BY league, player_name
