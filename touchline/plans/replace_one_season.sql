SELECT run_id, league, season, snapshot, id, player_name, team_title, "time", goals, xG
FROM season_rows
WHERE CASE WHEN league = 'EPL' AND season = 2021 THEN is_latest ELSE is_earliest END
