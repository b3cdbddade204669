"""Reference SQL (DuckDB dialect) for the deterministic jobs of :mod:`paddock.plans.jobs`.

Each constant states, over the raw tables registered as views under their
names, what the job of the same name returns with the default settings
(history 2022-2024, target 2025 round 1, all practice switches on).  They are
written independently of the DataFrame code and serve as test oracles.
"""

CURRENT = """
WITH cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lap_id ORDER BY received_at DESC) AS rn FROM lap_timing
  ) WHERE rn = 1
),
cur_q AS (
  SELECT DISTINCT ON (result_id) * EXCLUDE (mx) FROM (
    SELECT *, max(published_at) OVER (PARTITION BY series_id, season, round, session_type) AS mx
    FROM session_results WHERE session_type = 'Q'
  ) WHERE published_at = mx
),
classified_q AS (
  SELECT * FROM cur_q WHERE position IS NOT NULL AND isfinite(position)
),
admitted AS (
  SELECT DISTINCT c.series_id, c.season, c.round FROM event_calendar c
  WHERE c.season IN (2022, 2023, 2024)
    AND EXISTS (SELECT 1 FROM cur_laps l WHERE l.session_type = 'Q' AND l.series_id = c.series_id
                AND l.season = c.season AND l.round = c.round)
    AND EXISTS (SELECT 1 FROM cur_q r WHERE r.series_id = c.series_id AND r.season = c.season AND r.round = c.round)
),
q_driver AS (
  SELECT series_id, season, round, driver, min(lap_time_us) / 1e6 AS best_qual_time,
         first(team ORDER BY lap_number ASC NULLS LAST, lap_id ASC) AS constructor
  FROM cur_laps WHERE session_type = 'Q' AND driver IS NOT NULL
  GROUP BY ALL
),
labels AS (
  SELECT series_id, season, round, driver,
         CAST(trunc(arg_min(position, result_id)) AS INTEGER) AS qual_position
  FROM classified_q WHERE driver IS NOT NULL GROUP BY ALL
),
classified AS (
  SELECT d.*, l.qual_position FROM q_driver d JOIN labels l USING (series_id, season, round, driver)
),
pgap AS (
  SELECT series_id, season, round, session_type, driver,
         best_us / 1e6 - min(best_us) OVER (PARTITION BY series_id, season, round, session_type) / 1e6 AS gap
  FROM (SELECT series_id, season, round, session_type, driver, min(lap_time_us) AS best_us
        FROM cur_laps WHERE session_type IN ('FP1', 'FP2', 'FP3') GROUP BY ALL)
),
train_rows AS (
  SELECT c.series_id, c.season, c.round, c.driver, c.constructor, c.best_qual_time,
         (SELECT gap FROM pgap g WHERE g.series_id = c.series_id AND g.season = c.season AND g.round = c.round
            AND g.driver = c.driver AND g.session_type = 'FP1') AS fp1_gap,
         (SELECT gap FROM pgap g WHERE g.series_id = c.series_id AND g.season = c.season AND g.round = c.round
            AND g.driver = c.driver AND g.session_type = 'FP2') AS fp2_gap,
         (SELECT gap FROM pgap g WHERE g.series_id = c.series_id AND g.season = c.season AND g.round = c.round
            AND g.driver = c.driver AND g.session_type = 'FP3') AS fp3_gap,
         c.qual_position
  FROM classified c JOIN admitted a USING (series_id, season, round)
  WHERE c.constructor IS NOT NULL
),
prior AS (
  SELECT r.* FROM classified_q r JOIN admitted a USING (series_id, season, round) WHERE r.season < 2025
),
team_season AS (
  SELECT series_id, team_name, season, avg(trunc(position)) AS mean_position, count(*) AS results
  FROM prior GROUP BY ALL
),
strength AS (
  SELECT series_id, team_name,
         sum(w * mean_position) / sum(w) AS strength
  FROM (SELECT *, CASE 2025 - season - 1 WHEN 0 THEN 1.0 WHEN 1 THEN 0.8 WHEN 2 THEN 0.6 WHEN 3 THEN 0.4
                  ELSE 0.2 END AS w FROM team_season WHERE team_name IS NOT NULL)
  GROUP BY ALL
),
team_fallback AS (
  SELECT s.series_id, coalesce((SELECT avg(trunc(position)) FROM prior p WHERE p.series_id = s.series_id), 10.0)
         AS team_fallback
  FROM (SELECT DISTINCT series_id FROM event_calendar) s
),
driver_form AS (
  SELECT series_id, driver, avg(qual_position) AS driver_avg_qual_pos, count(*) AS rows FROM train_rows GROUP BY ALL
),
driver_fallback AS (
  SELECT series_id, avg(driver_avg_qual_pos) AS driver_fallback FROM driver_form GROUP BY ALL
),
gap_means AS (
  SELECT series_id, avg(fp1_gap) AS m1, avg(fp2_gap) AS m2, avg(fp3_gap) AS m3 FROM train_rows GROUP BY ALL
),
target AS (
  SELECT c.series_id, c.driver, c.best_qual_time,
         coalesce(df.driver_avg_qual_pos, fb.driver_fallback) AS driver_avg_qual_pos,
         coalesce(st.strength, tf.team_fallback) AS constructor_strength,
         gm.m1 AS fp1_gap, gm.m2 AS fp2_gap, gm.m3 AS fp3_gap, c.qual_position
  FROM classified c
  LEFT JOIN driver_form df ON df.series_id = c.series_id AND df.driver = c.driver
  LEFT JOIN driver_fallback fb ON fb.series_id = c.series_id
  LEFT JOIN strength st ON st.series_id = c.series_id AND st.team_name = c.constructor
  LEFT JOIN team_fallback tf ON tf.series_id = c.series_id
  LEFT JOIN gap_means gm ON gm.series_id = c.series_id
  WHERE c.season = 2025 AND c.round = 1
)
"""

BEST_LAP_SQL = CURRENT + """
SELECT series_id, season, round, session_type, driver, min(lap_time_us) / 1e6 AS best_seconds
FROM cur_laps WHERE driver IS NOT NULL GROUP BY ALL
"""

SESSION_DRIVERS_SQL = CURRENT + """
SELECT DISTINCT series_id, season, round, session_type, driver FROM cur_laps WHERE driver IS NOT NULL
"""

FIRST_TEAM_SQL = CURRENT + """
SELECT series_id, season, round, session_type, driver,
       first(team ORDER BY lap_number ASC NULLS LAST, lap_id ASC) AS constructor
FROM cur_laps WHERE driver IS NOT NULL GROUP BY ALL
"""

SESSION_FASTEST_LAP_SQL = CURRENT + """
SELECT series_id, season, round, session_type, min(lap_time_us) / 1e6 AS fastest_seconds
FROM cur_laps WHERE session_type IN ('FP1', 'FP2', 'FP3') GROUP BY ALL
"""

PRACTICE_GAP_SQL = CURRENT + """
SELECT * FROM pgap WHERE driver IS NOT NULL
"""

LAP_SECONDS_SQL = CURRENT + """
SELECT lap_id, lap_time_us / 1e6 AS lap_seconds, sector1_us / 1e6 AS sector1_s, sector2_us / 1e6 AS sector2_s,
       sector3_us / 1e6 AS sector3_s
FROM cur_laps
"""

CLASSIFIED_RESULTS_SQL = CURRENT + """
SELECT result_id, series_id, season, round, driver, position FROM classified_q WHERE driver IS NOT NULL
"""

POSITION_LABEL_SQL = CURRENT + """
SELECT result_id, series_id, season, round, driver,
       CASE WHEN position IS NOT NULL AND isfinite(position) THEN CAST(trunc(position) AS INTEGER) END AS qual_position
FROM cur_q
"""

SCHEDULE_SCAN_SQL = """
SELECT DISTINCT series_id, season, round FROM event_calendar WHERE season IN (2022, 2023, 2024)
"""

HISTORY_SCAN_SQL = CURRENT + "SELECT * FROM admitted"

PRIOR_SEASON_RESULTS_SQL = CURRENT + """
SELECT result_id, series_id, season, round, driver, team_name, position FROM prior
"""

CONSTRUCTOR_SEASON_MEAN_SQL = CURRENT + "SELECT * FROM team_season"

CONSTRUCTOR_STRENGTH_SQL = CURRENT + "SELECT * FROM strength"

GLOBAL_CONSTRUCTOR_MEAN_SQL = CURRENT + "SELECT * FROM team_fallback"

TRAINING_ROWS_SQL = CURRENT + "SELECT * FROM train_rows"

DRIVER_AVG_POSITION_SQL = CURRENT + "SELECT * FROM driver_form"

GLOBAL_DRIVER_MEAN_SQL = CURRENT + "SELECT * FROM driver_fallback"

KNOWN_TEAM_FILTER_SQL = CURRENT + """
SELECT series_id, season, round, driver, constructor FROM train_rows
"""

CLASSIFIED_DRIVERS_SQL = CURRENT + """
SELECT series_id, season, round, driver FROM classified JOIN admitted USING (series_id, season, round)
UNION
SELECT series_id, season, round, driver FROM classified WHERE season = 2025 AND round = 1
"""

LABEL_JOIN_SQL = CURRENT + """
SELECT series_id, season, round, driver, qual_position FROM classified JOIN admitted USING (series_id, season, round)
UNION
SELECT series_id, season, round, driver, qual_position FROM classified WHERE season = 2025 AND round = 1
"""

TARGET_FEATURES_SQL = CURRENT + "SELECT * FROM target"

MAE_SQL = CURRENT + """
SELECT series_id, avg(abs(qual_position - floor(driver_avg_qual_pos))) AS mae
FROM target WHERE qual_position IS NOT NULL AND driver_avg_qual_pos IS NOT NULL GROUP BY ALL
"""

POLE_SITTERS_BY_TEAM_SQL = CURRENT + """
SELECT series_id, season, team_name, count(DISTINCT round) AS poles, count(*) AS pole_rows
FROM cur_q WHERE position = 1.0 GROUP BY ALL
"""

AVERAGE_RANK_SQL = CURRENT + """
SELECT series_id, season, round, driver, best_seconds,
       rank() OVER (PARTITION BY series_id, season, round ORDER BY best_seconds)
       + (count(*) OVER (PARTITION BY series_id, season, round, best_seconds) - 1) / 2.0 AS avg_rank
FROM (SELECT series_id, season, round, driver, min(lap_time_us) / 1e6 AS best_seconds
      FROM cur_laps WHERE session_type = 'Q' AND driver IS NOT NULL GROUP BY ALL)
WHERE best_seconds IS NOT NULL
"""

RESULTS_CURRENT_CLASSIFICATION_SQL = """
SELECT DISTINCT ON (result_id) * EXCLUDE (mx) FROM (
  SELECT *, max(published_at) OVER (PARTITION BY series_id, season, round, session_type) AS mx FROM session_results
) WHERE published_at = mx
"""

CALENDAR_CURRENT_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY published_at DESC) AS rn FROM event_calendar
) WHERE rn = 1
"""

DRIVER_SEASON_FORM_SQL = CURRENT + """
SELECT series_id, season, driver, count(*) AS sessions, avg(qual_position) AS mean_position,
       min(qual_position) AS best_position
FROM classified GROUP BY ALL
"""

QUERIES = {
    "best_lap": BEST_LAP_SQL,
    "session_drivers": SESSION_DRIVERS_SQL,
    "first_team": FIRST_TEAM_SQL,
    "session_fastest_lap": SESSION_FASTEST_LAP_SQL,
    "practice_gap": PRACTICE_GAP_SQL,
    "lap_seconds": LAP_SECONDS_SQL,
    "classified_results": CLASSIFIED_RESULTS_SQL,
    "position_label": POSITION_LABEL_SQL,
    "schedule_scan": SCHEDULE_SCAN_SQL,
    "history_scan": HISTORY_SCAN_SQL,
    "prior_season_results": PRIOR_SEASON_RESULTS_SQL,
    "constructor_season_mean": CONSTRUCTOR_SEASON_MEAN_SQL,
    "constructor_strength": CONSTRUCTOR_STRENGTH_SQL,
    "global_constructor_mean": GLOBAL_CONSTRUCTOR_MEAN_SQL,
    "training_rows": TRAINING_ROWS_SQL,
    "driver_avg_position": DRIVER_AVG_POSITION_SQL,
    "global_driver_mean": GLOBAL_DRIVER_MEAN_SQL,
    "known_team_filter": KNOWN_TEAM_FILTER_SQL,
    "classified_drivers": CLASSIFIED_DRIVERS_SQL,
    "label_join": LABEL_JOIN_SQL,
    "target_features": TARGET_FEATURES_SQL,
    "mae": MAE_SQL,
    "pole_sitters_by_team": POLE_SITTERS_BY_TEAM_SQL,
    "average_rank": AVERAGE_RANK_SQL,
    "results_current_classification": RESULTS_CURRENT_CLASSIFICATION_SQL,
    "calendar_current_version": CALENDAR_CURRENT_VERSION_SQL,
    "driver_season_form": DRIVER_SEASON_FORM_SQL,
}
