-- Fetches, current documents and the rows of the two feeds.
WITH fetches AS (
    SELECT DISTINCT *, coalesce(status = 200 AND body IS NOT NULL, false) AS usable
    FROM (
        SELECT *, 'pages' AS source FROM stat_pages
        UNION ALL BY NAME SELECT *, 'fantasy' AS source FROM fantasy_feeds
        UNION ALL BY NAME SELECT *, 'season' AS source FROM season_feeds
    )
),
usable_fetches AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_id, source, page ORDER BY fetched_at DESC, doc_id DESC) = 1 AS is_current
    FROM fetches
    WHERE usable
),
feeds AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS feed
    FROM usable_fetches
    WHERE source <> 'pages'
),
fantasy_lookups AS (
    SELECT doc_id, list_name, (entry ->> 'id')::BIGINT AS id,
           CASE list_name WHEN 'teams' THEN entry ->> 'name' ELSE entry ->> 'plural_name_short' END AS label
    FROM (
        SELECT doc_id, 'teams' AS list_name, unnest(feed -> '$.teams[*]') AS entry FROM feeds WHERE source = 'fantasy'
        UNION ALL
        SELECT doc_id, 'element_types', unnest(feed -> '$.element_types[*]') FROM feeds WHERE source = 'fantasy'
    )
),
fantasy_elements AS (
    SELECT * EXCLUDE (element), unnest(from_json(element, '{
               "id": "BIGINT", "element_type": "BIGINT", "first_name": "VARCHAR", "second_name": "VARCHAR",
               "photo": "VARCHAR", "team": "BIGINT", "web_name": "VARCHAR", "points_per_game": "VARCHAR",
               "now_cost": "BIGINT", "clean_sheets": "BIGINT"}'))
    FROM (
        SELECT doc_id, run_id, league, season, snapshot, fetched_at, is_current,
               unnest(feed -> '$.elements[*]') AS element, generate_subscripts(feed -> '$.elements[*]', 1) AS row_no
        FROM feeds
        WHERE source = 'fantasy'
          AND json_type(feed, '$.teams') = 'ARRAY' AND json_type(feed, '$.element_types') = 'ARRAY'
          AND doc_id NOT IN (SELECT doc_id FROM fantasy_lookups GROUP BY doc_id, list_name, id HAVING count(id) > 1)
    )
),
all_fantasy_rows AS (
    SELECT e.* REPLACE (e.now_cost::DOUBLE / 10 AS now_cost),
           e.first_name || ' ' || e.second_name AS player, p.label AS "position", t.label AS team_name,
           e.id IS NOT NULL AND row_number() OVER (PARTITION BY e.doc_id, e.id ORDER BY e.row_no) = 1 AS is_first
    FROM fantasy_elements e
    LEFT JOIN fantasy_lookups p ON p.doc_id = e.doc_id AND p.list_name = 'element_types' AND p.id = e.element_type
    LEFT JOIN fantasy_lookups t ON t.doc_id = e.doc_id AND t.list_name = 'teams' AND t.id = e.team
    WHERE e.doc_id IN (
        SELECT doc_id FROM fantasy_elements GROUP BY doc_id
        HAVING least(count(id), count(element_type), count(first_name), count(second_name), count(photo),
                     count(team), count(web_name), count(points_per_game), count(now_cost), count(clean_sheets)) > 0
    )
),
fantasy_rows AS (
    SELECT *,
           rank() OVER (PARTITION BY league, season ORDER BY snapshot DESC, run_id DESC) = 1 AS is_latest
    FROM all_fantasy_rows
    WHERE is_current
),
all_season_rows AS (
    SELECT *, coalesce(id, '') <> '' AND row_number() OVER (PARTITION BY doc_id, id ORDER BY row_no) = 1 AS is_first
    FROM (
        SELECT *, unnest(from_json(record, '{
                   "id": "VARCHAR", "player_name": "VARCHAR", "games": "VARCHAR", "time": "VARCHAR",
                   "goals": "VARCHAR", "xG": "VARCHAR", "assists": "VARCHAR", "xA": "VARCHAR", "shots": "VARCHAR",
                   "key_passes": "VARCHAR", "yellow_cards": "VARCHAR", "red_cards": "VARCHAR",
                   "position": "VARCHAR", "team_title": "VARCHAR", "npg": "VARCHAR", "note": "VARCHAR"}'))
        FROM (
            SELECT doc_id, run_id, league, season, snapshot, fetched_at, is_current,
                   unnest(feed -> '$[*]') AS record, generate_subscripts(feed -> '$[*]', 1) AS row_no
            FROM feeds
            WHERE source = 'season' AND list_distinct(json_type(feed, '$[*]')) = ['OBJECT']
        )
    )
),
season_rows AS (
    SELECT *,
           rank() OVER (PARTITION BY league, season ORDER BY snapshot, run_id) = 1 AS is_earliest,
           rank() OVER (PARTITION BY league, season ORDER BY snapshot DESC, run_id DESC) = 1 AS is_latest
    FROM all_season_rows
    WHERE is_current
),
season_totals AS (
    SELECT run_id, league, season, snapshot, id, player_name, is_latest,
           try_cast(regexp_extract(replace("time", ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS minutes,
           try_cast(regexp_extract(replace(goals, ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS goals,
           try_cast(regexp_extract(replace(assists, ',', ''), '^[+-]?[0-9]+$') AS BIGINT) AS assists,
           try_cast(regexp_extract(replace(xG, ',', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    AS DOUBLE) AS xg
    FROM season_rows
    WHERE is_first
),
season_deltas AS (
    SELECT run_id, league, season, snapshot, id, player_name,
           (snapshot - lag(snapshot) OVER runs)::INT AS days,
           minutes - lag(minutes) OVER runs AS minutes,
           goals - lag(goals) OVER runs AS goals,
           assists - lag(assists) OVER runs AS assists,
           xg - lag(xg) OVER runs AS xg
    FROM season_totals
    WINDOW runs AS (PARTITION BY league, season, id ORDER BY snapshot, run_id)
    QUALIFY days IS NOT NULL
)
