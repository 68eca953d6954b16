SELECT photo, run_id, player,
       lag(league) OVER career AS from_league, lag(team_name) OVER career AS from_team,
       league AS to_league, team_name AS to_team,
       lag(snapshot) OVER career AS last_seen, snapshot AS first_seen
FROM (
    SELECT * FROM fantasy_rows
    WHERE photo <> '' AND team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, photo ORDER BY row_no) = 1
)
WINDOW career AS (PARTITION BY photo ORDER BY snapshot, run_id)
QUALIFY from_league <> to_league OR from_team <> to_team
