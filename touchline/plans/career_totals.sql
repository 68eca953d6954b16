SELECT id,
       last(player_name ORDER BY snapshot, run_id) FILTER (WHERE player_name IS NOT NULL) AS player_name,
       count(DISTINCT season) AS n_seasons, count(DISTINCT league) AS n_leagues,
       sum(minutes)::BIGINT AS minutes, sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists, sum(xg) AS xg,
       sum(goals) / nullif(sum(xg), 0) AS goals_per_xg
FROM season_totals
WHERE is_latest
GROUP BY id
