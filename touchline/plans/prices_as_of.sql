SELECT r.run_id, r.league, r.season, r.snapshot, price_run_id, (r.snapshot - priced_on)::INT AS age_days,
       id, player, now_cost
FROM (
    SELECT *,
           last_value(CASE WHEN has_prices THEN run_id END IGNORE NULLS) OVER runs AS price_run_id,
           max(CASE WHEN has_prices THEN snapshot END) OVER runs AS priced_on
    FROM (SELECT *, run_id IN (SELECT run_id FROM fantasy_rows) AS has_prices FROM scrape_runs)
    WINDOW runs AS (PARTITION BY league, season ORDER BY snapshot, run_id)
) r
JOIN fantasy_rows f ON f.run_id = price_run_id AND is_first
