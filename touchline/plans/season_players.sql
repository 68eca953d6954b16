SELECT run_id, league, season, snapshot, id, player_name, games, "time", goals, xG, assists, xA, shots, key_passes,
       yellow_cards, red_cards, "position", team_title, npg, note
FROM season_rows
