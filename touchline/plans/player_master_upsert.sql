SELECT id, player_name, league, season, team_title, "position", doc_id, snapshot,
       min(snapshot) OVER (PARTITION BY id) AS first_snapshot
FROM all_season_rows
WHERE is_first
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, fetched_at DESC, doc_id DESC) = 1
