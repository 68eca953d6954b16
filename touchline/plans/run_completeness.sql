SELECT run_id, r.league, r.season, r.snapshot, r.league IS NOT NULL AS logged,
       count(doc_id) AS n_fetches,
       count(doc_id) FILTER (WHERE NOT usable) AS n_failed,
       list_filter(
           ['defense', 'fantasy', 'gca', 'keepers', 'keepersadv', 'misc', 'passing', 'passing_types', 'playingtime',
            'possession', 'season', 'shooting', 'stats'],
           lambda slot: NOT list_contains(
               list(CASE WHEN usable THEN coalesce('page ' || page, source) END),
               CASE WHEN slot IN ('fantasy', 'season') THEN slot ELSE 'page ' || slot END)
       ) AS missing
FROM scrape_runs r
FULL JOIN fetches USING (run_id)
GROUP BY run_id, r.league, r.season, r.snapshot
