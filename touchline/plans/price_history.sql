SELECT league, season, id, version::INT AS version, now_cost, team_name, min(snapshot) AS valid_from,
       lead(min(snapshot)) OVER (PARTITION BY league, season, id ORDER BY version) AS valid_to,
       count(*) AS n_runs
FROM (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY league, season, id ORDER BY snapshot, run_id) AS version
    FROM (
        SELECT *, row_number() OVER runs = 1
                  OR now_cost IS DISTINCT FROM lag(now_cost) OVER runs
                  OR team_name IS DISTINCT FROM lag(team_name) OVER runs AS is_start
        FROM fantasy_rows
        WHERE is_first
        WINDOW runs AS (PARTITION BY league, season, id ORDER BY snapshot, run_id)
    )
)
GROUP BY league, season, id, version, now_cost, team_name
