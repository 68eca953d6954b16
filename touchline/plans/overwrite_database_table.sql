SELECT run_id, league, season, snapshot, id, player, web_name, "position", team_name, points_per_game, now_cost,
       clean_sheets
FROM fantasy_rows
WHERE is_latest
