SELECT league, season, id, doc_id, snapshot,
       lag(now_cost) OVER (PARTITION BY league, season, id ORDER BY fetched_at, doc_id) AS old_cost,
       now_cost AS new_cost
FROM all_fantasy_rows
WHERE is_first AND now_cost IS NOT NULL
QUALIFY old_cost <> new_cost
