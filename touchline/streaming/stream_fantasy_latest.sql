SELECT run_id, league, season, snapshot, doc_id, id, player, "position", team_name, now_cost, points_per_game
FROM all_fantasy_rows
QUALIFY rank() OVER (PARTITION BY league, season ORDER BY snapshot DESC, fetched_at DESC, doc_id DESC) = 1
