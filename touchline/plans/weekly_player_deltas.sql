SELECT *, coalesce(minutes < 0 OR goals < 0 OR assists < 0, false) AS corrected
FROM season_deltas
