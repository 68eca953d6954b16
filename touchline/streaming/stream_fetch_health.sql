SELECT source, date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE NOT usable) AS n_failed,
       count(*) FILTER (WHERE status = 429) AS n_rate_limited,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM fetches
GROUP BY source, week_start
