SELECT run_id, lookup, missing_id, count(*) AS n_rows, list_sort(list_distinct(list(id))) AS player_ids
FROM (
    SELECT run_id, id, 'team' AS lookup, team AS missing_id FROM fantasy_rows WHERE team_name IS NULL
    UNION ALL
    SELECT run_id, id, 'position', element_type FROM fantasy_rows WHERE "position" IS NULL
)
GROUP BY run_id, lookup, missing_id
