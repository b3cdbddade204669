"""Reference SQL (DuckDB) of the analyses that SQL can state, over views named like the tables."""

from paddock.plans.reference_sql import CURRENT

TEAM_IDENTITY_SQL = r"""
WITH used AS (
  SELECT series_id, team AS name, season FROM lap_timing WHERE team IS NOT NULL
  UNION ALL SELECT series_id, team_name, season FROM session_results WHERE team_name IS NOT NULL
), names AS (
  SELECT series_id, name, trim(regexp_replace(lower(name), ' +', ' ', 'g')) AS plain, min(season) AS first_season, max(season) AS last_season
  FROM used GROUP BY ALL
), keyed AS (
  SELECT n.series_id, n.name, arg_min(k.plain, length(k.plain)) AS team_key, n.first_season, n.last_season
  FROM names n JOIN names k ON n.series_id = k.series_id AND (n.plain = k.plain OR ends_with(n.plain, ' ' || k.plain))
  GROUP BY n.series_id, n.name, n.first_season, n.last_season
)
SELECT series_id, name, team_key, first_season, last_season, count(*) OVER (PARTITION BY series_id, team_key) AS team_names FROM keyed
"""

# Each weekend is joined with all that came before it.
PRE_QUALIFYING_FEATURES_SQL = CURRENT + """, available AS (
  SELECT DISTINCT series_id, season, round FROM event_calendar
  SEMI JOIN (SELECT * FROM cur_laps WHERE session_type = 'Q') USING (series_id, season, round)
), season_means AS (
  SELECT series_id, team_name, season, avg(trunc(position)) AS mean, sum(trunc(position)) AS total, count(*) AS n
  FROM classified_q SEMI JOIN available USING (series_id, season, round) GROUP BY ALL
), weighted AS (
  SELECT t.season AS target, m.*, greatest(0.2, 1.0 - 0.2 * (t.season - m.season - 1)) AS w
  FROM (SELECT unnest(range(2019, 2027)) AS season) t JOIN season_means m ON m.season < t.season
), team_strength AS (
  SELECT series_id, target, team_name, sum(w * mean) / sum(w) AS strength FROM weighted WHERE team_name IS NOT NULL GROUP BY ALL
), any_strength AS (
  SELECT series_id, target, sum(total) / sum(n) AS strength FROM weighted GROUP BY ALL
), practised AS (
  SELECT series_id, season, round, driver,
         first(team ORDER BY session_type, lap_number ASC NULLS LAST, lap_id) AS constructor
  FROM cur_laps WHERE session_type IN ('FP1', 'FP2', 'FP3') AND driver IS NOT NULL GROUP BY ALL
), form AS (
  SELECT r.series_id, r.season, r.round, c.driver, avg(c.qual_position) AS mean
  FROM (SELECT DISTINCT series_id, season, round FROM practised) r
  JOIN classified c ON c.series_id = r.series_id AND (c.season < r.season OR c.season = r.season AND c.round < r.round) GROUP BY ALL
), others AS (
  SELECT series_id, season, round, round(avg(mean), 12) AS mean FROM form GROUP BY ALL
), gaps AS (
  SELECT series_id, season, round, driver, max(gap) FILTER (session_type = 'FP1') AS fp1_gap,
         max(gap) FILTER (session_type = 'FP2') AS fp2_gap, max(gap) FILTER (session_type = 'FP3') AS fp3_gap
  FROM pgap GROUP BY ALL
)
SELECT r.series_id, r.season, r.round, r.driver, r.constructor, coalesce(f.mean, o.mean) AS driver_avg_qual_pos,
       coalesce(t.strength, a.strength, 10.0) AS constructor_strength, fp1_gap, fp2_gap, fp3_gap, c.qual_position
FROM practised r
LEFT JOIN form f USING (series_id, season, round, driver)
LEFT JOIN others o USING (series_id, season, round)
LEFT JOIN gaps g USING (series_id, season, round, driver)
LEFT JOIN classified c USING (series_id, season, round, driver)
LEFT JOIN team_strength t ON t.series_id = r.series_id AND t.target = r.season AND t.team_name = r.constructor
LEFT JOIN any_strength a ON a.series_id = r.series_id AND a.target = r.season
"""

QUERIES = {"team_identity": TEAM_IDENTITY_SQL, "pre_qualifying_features": PRE_QUALIFYING_FEATURES_SQL}
