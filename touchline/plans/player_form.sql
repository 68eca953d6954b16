SELECT *, CASE WHEN minutes > 0 THEN 90 * (goals + assists) / minutes END AS involvements90
FROM (
    SELECT DISTINCT league, season, id, snapshot, count(*) OVER weeks AS n_deltas,
           (sum(minutes) OVER weeks)::BIGINT AS minutes,
           (sum(goals) OVER weeks)::BIGINT AS goals,
           (sum(assists) OVER weeks)::BIGINT AS assists
    FROM season_deltas
    WINDOW weeks AS (PARTITION BY league, season, id ORDER BY snapshot RANGE INTERVAL 27 DAYS PRECEDING)
)
