SELECT run_id, league, season, snapshot, id, element_type, first_name, second_name, photo, team, web_name,
       points_per_game, now_cost, clean_sheets, player, "position", team_name
FROM fantasy_rows
