SELECT run_id, count(*)::INT AS n_slots, count(*) = 13 AS ready, min(filled_at) AS first_at,
       CASE WHEN count(*) = 13 THEN max(filled_at) END AS ready_at
FROM (
    SELECT run_id, min(landed_at) AS filled_at
    FROM usable_fetches
    WHERE source <> 'pages'
       OR page IN ('stats', 'misc', 'playingtime', 'defense', 'shooting', 'gca', 'passing', 'passing_types',
                   'possession', 'keepers', 'keepersadv')
    GROUP BY run_id, source, page
)
GROUP BY run_id
