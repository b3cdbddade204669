"""Feature building for qualifying forecasts.

Session facts (classified drivers with best lap, first-lap team and label; the
practice gaps; which sessions exist) do not depend on any forecast setting, so
they are computed once from the current tables.  Everything run-specific is a
join of those facts with the :class:`~paddock.plans.runs.ForecastRuns` tables,
and the fitted statistics (driver form, gap means, team strength and their
fallbacks) stay DataFrames keyed by run, serving training and target rows.

Semantics kept on purpose:

* team strength is keyed by the results' team name and looked up by the laps'
  first-lap team, exactly, so a renamed team is unseen;
* the driver fallback is a mean of per-driver means; the team fallback is a
  mean of result rows (10.0 when there are none);
* driver form includes each training row's own label, and the features come
  from the very session being predicted: the model estimates a session in
  hindsight, it does not forecast one before it is run;
* a training row whose first-lap team is null is dropped; a target row is kept
  and takes the team fallback;
* the target's own practice is never read: its gaps are the training means.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import is_finite, micros_to_seconds, recency_weight, truncated_position
from paddock.operators.current import current_laps, current_results
from paddock.operators.laps import gap_to_fastest
from paddock.operators.results import first_classified_label
from paddock.plans.runs import ForecastRuns
from paddock.session import checkpointed
from paddock.sources.schemas import PRACTICE_SESSIONS, SESSION_KEYS, WEEKEND_KEYS
from paddock.sources.tables import TimingTables

FEATURES = ["best_qual_time", "driver_avg_qual_pos", "constructor_strength", "fp1_gap", "fp2_gap", "fp3_gap"]
GAPS = ["fp1_gap", "fp2_gap", "fp3_gap"]
DEFAULT_TEAM_FALLBACK = 10.0


class SessionFacts:
    """Setting-independent facts of every session, derived from the raw tables."""

    def __init__(self, tables: TimingTables):
        self.tables = tables

    @cached_property
    def laps(self) -> DataFrame:
        """Current laps: the latest received version of each lap."""
        return current_laps(self.tables.laps)

    @cached_property
    def driver_sessions(self) -> DataFrame:
        """One row per session and driver: best lap and first-lap team; laps without a driver share a row.

        The lap table is read once for it. It is written, because most other
        facts derive from it, and is far smaller than the laps.
        """
        order = F.struct(F.col("lap_number").isNull().alias("nl"), F.col("lap_number"), F.col("lap_id"))
        return self.laps.groupBy(*SESSION_KEYS, "driver").agg(
            F.min("lap_time_us").alias("best_us"), F.min_by("team", order).alias("constructor")
        ).transform(checkpointed)

    @cached_property
    def q_results(self) -> DataFrame:
        """Current qualifying (Q) classifications."""
        return current_results(self.tables.results, ["Q"])

    @cached_property
    def calendar_rounds(self) -> DataFrame:
        """Distinct (series, season, round) listed in any calendar version."""
        return self.tables.calendar.select(*WEEKEND_KEYS).distinct()

    @cached_property
    def q_available(self) -> DataFrame:
        """Weekends whose Q session has at least one current lap and one current result row."""
        with_laps = self.driver_sessions.where(F.col("session_type") == "Q").select(*WEEKEND_KEYS).distinct()
        with_results = self.q_results.select(*WEEKEND_KEYS).distinct()
        return with_laps.join(with_results, WEEKEND_KEYS, "left_semi")

    @cached_property
    def q_driver_laps(self) -> DataFrame:
        """Per Q session and non-null driver: best lap (seconds) and first-lap team."""
        return self.driver_sessions.where((F.col("session_type") == "Q") & F.col("driver").isNotNull()).select(
            *WEEKEND_KEYS, "driver", micros_to_seconds("best_us").alias("best_qual_time"), "constructor")

    @cached_property
    def labels(self) -> DataFrame:
        return first_classified_label(self.q_results)

    @cached_property
    def classified(self) -> DataFrame:
        """Drivers with Q laps and a classified result in the same session, with their facts."""
        return self.q_driver_laps.join(self.labels, [*WEEKEND_KEYS, "driver"])

    @cached_property
    def practice_gaps(self) -> DataFrame:
        """Per weekend and driver: the FP1, FP2 and FP3 gaps as columns (one pre-aggregated pivot)."""
        gaps = gap_to_fastest(self.driver_sessions.where(F.col("session_type").isin(PRACTICE_SESSIONS)))
        return gaps.groupBy(*WEEKEND_KEYS, "driver").agg(
            *[F.max(F.when(F.col("session_type") == s, F.col("gap"))).alias(f"{s.lower()}_gap") for s in PRACTICE_SESSIONS]
        )

    @cached_property
    def practice_sessions(self) -> DataFrame:
        """Practice sessions that have at least one current lap."""
        return (
            self.driver_sessions.where(F.col("session_type").isin(PRACTICE_SESSIONS))
            .select(*WEEKEND_KEYS, "session_type")
            .distinct()
        )

    @cached_property
    def classified_q_results(self) -> DataFrame:
        """Current Q result rows with a finite position, null drivers and teams kept."""
        return self.q_results.where(is_finite("position"))


@dataclass
class RunFeatures:
    """Run-specific features and fitted statistics, all lazy DataFrames."""

    facts: SessionFacts
    runs: ForecastRuns

    @cached_property
    def scheduled(self) -> DataFrame:
        """Calendar rounds of each run's series in its history seasons."""
        r = self.runs.runs.select("run_id", "series_id")
        return (
            r.join(self.runs.history, "run_id")
            .join(self.facts.calendar_rounds, ["series_id", "season"])
            .select("run_id", "series_id", "season", "round")
        )

    @cached_property
    def admitted(self) -> DataFrame:
        """History rounds whose qualifying session is available."""
        return self.scheduled.join(self.facts.q_available, WEEKEND_KEYS, "left_semi")

    @cached_property
    def candidates(self) -> DataFrame:
        """Classified drivers of admitted history rounds, before the team filter."""
        return self.admitted.join(self.facts.classified, WEEKEND_KEYS)

    @cached_property
    def known_team(self) -> DataFrame:
        return self.candidates.where(F.col("constructor").isNotNull())

    @cached_property
    def training_rows(self) -> DataFrame:
        """One row per kept candidate with best lap, team, label and practice gaps (unfilled)."""
        switches = self.runs.runs.select("run_id", "use_fp1", "use_fp2", "use_fp3")
        rows = self.known_team.join(self.facts.practice_gaps, [*WEEKEND_KEYS, "driver"], "left").join(
            switches, "run_id"
        )
        return rows.select(
            "run_id", "series_id", "season", "round", "driver", "constructor", "best_qual_time",
            *[F.when(F.col(f"use_fp{i}"), F.col(f"fp{i}_gap")).alias(f"fp{i}_gap") for i in (1, 2, 3)],
            "qual_position",
        )

    @cached_property
    def written_training_rows(self) -> DataFrame:
        """The training rows as a written table, from which every fitted statistic is taken."""
        return self.training_rows.transform(checkpointed)

    @cached_property
    def driver_form(self) -> DataFrame:
        """Mean label per run and driver over the training rows (a target encoding)."""
        return self.written_training_rows.groupBy("run_id", "driver").agg(
            F.avg("qual_position").alias("driver_avg_qual_pos"), F.count(F.lit(1)).alias("rows")
        )

    @cached_property
    def driver_fallback(self) -> DataFrame:
        """Plain mean of the per-driver means, per run with training rows."""
        return self.driver_form.groupBy("run_id").agg(F.avg("driver_avg_qual_pos").alias("driver_fallback"))

    @cached_property
    def gap_means(self) -> DataFrame:
        """Per run, the mean of each gap column over its non-null training values."""
        return self.written_training_rows.groupBy("run_id").agg(*[F.avg(g).alias(g) for g in GAPS])

    @cached_property
    def prior_results(self) -> DataFrame:
        """Classified current Q results of admitted rounds before the run's target season."""
        target = self.runs.runs.select("run_id", "target_season")
        rounds = self.admitted.join(target, "run_id").where(F.col("season") < F.col("target_season"))
        return rounds.join(self.facts.classified_q_results, WEEKEND_KEYS).select(
            "run_id", "target_season", "result_id", "series_id", "season", "round", "driver", "team_name", "position"
        )

    @cached_property
    def team_season_means(self) -> DataFrame:
        """Mean truncated position and row count per run, team name (null included) and season."""
        return self.prior_results.groupBy("run_id", "target_season", "series_id", "team_name", "season").agg(
            F.avg(truncated_position("position")).alias("mean_position"), F.count(F.lit(1)).alias("results")
        )

    @cached_property
    def team_strength(self) -> DataFrame:
        """Recency-weighted mean of each team's season means; each season counts once."""
        w = recency_weight("season", "target_season")
        return (
            self.team_season_means.where(F.col("team_name").isNotNull())
            .groupBy("run_id", "series_id", "team_name")
            .agg((F.sum(w * F.col("mean_position")) / F.sum(w)).alias("strength"))
        )

    @cached_property
    def team_fallback(self) -> DataFrame:
        """Per run: the mean of all prior result rows' truncated positions, 10.0 when none."""
        means = self.prior_results.groupBy("run_id").agg(F.avg(truncated_position("position")).alias("_m"))
        return self.runs.runs.select("run_id").join(means, "run_id", "left").select(
            "run_id", F.coalesce("_m", F.lit(DEFAULT_TEAM_FALLBACK)).alias("team_fallback")
        )

    def _with_driver_form(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.driver_form.drop("rows"), ["run_id", "driver"], "left")
            .join(self.driver_fallback, "run_id", "left")
            .withColumn("driver_used_fallback", F.col("driver_avg_qual_pos").isNull())
            .withColumn("driver_avg_qual_pos", F.coalesce("driver_avg_qual_pos", "driver_fallback"))
            .drop("driver_fallback")
        )

    def _with_team_strength(self, rows: DataFrame) -> DataFrame:
        strength = self.team_strength.select("run_id", F.col("team_name").alias("constructor"), "strength")
        return (
            rows.join(strength, ["run_id", "constructor"], "left")
            .join(self.team_fallback, "run_id", "left")
            .withColumn("team_used_fallback", F.col("strength").isNull())
            .withColumn("constructor_strength", F.coalesce("strength", "team_fallback"))
            .drop("strength", "team_fallback")
        )

    @cached_property
    def imputed_training_rows(self) -> DataFrame:
        """Training rows with each null gap replaced by its run's column mean."""
        means = self.gap_means.select("run_id", *[F.col(g).alias(f"_mean_{g}") for g in GAPS])
        return self.written_training_rows.join(means, "run_id").select(
            *[c for c in self.training_rows.columns if c not in GAPS],
            *[F.coalesce(g, f"_mean_{g}").alias(g) for g in GAPS],
        )

    @cached_property
    def training_features(self) -> DataFrame:
        rows = self._with_team_strength(self._with_driver_form(self.imputed_training_rows))
        return rows.select(
            "run_id", "series_id", "season", "round", "driver", "constructor", *FEATURES, "qual_position",
            "driver_used_fallback", "team_used_fallback",
        )

    @cached_property
    def target_rows(self) -> DataFrame:
        """Classified drivers of each run's target sessions, with best lap, team and label."""
        return self.runs.targets.join(self.facts.classified, WEEKEND_KEYS)

    @cached_property
    def target_gaps(self) -> DataFrame:
        """Training means of the gaps given to every target row of a run."""
        return self.target_rows.select("run_id", "series_id", "season", "round", "driver").join(
            self.gap_means, "run_id", "left"
        )

    @cached_property
    def target_features(self) -> DataFrame:
        rows = self.target_rows.join(self.gap_means, "run_id", "left")
        rows = self._with_team_strength(self._with_driver_form(rows))
        return rows.select(
            "run_id", "series_id", "season", "round", "driver", "constructor", *FEATURES, "qual_position",
            "driver_used_fallback", "team_used_fallback",
        )


def strength_by_target(rf: RunFeatures) -> DataFrame:
    """Team strength of every run by championship and target season; the row with a null team name holds the fallback."""
    runs = rf.runs.runs.select("run_id", "series_id", "target_season")
    teams = rf.team_strength.drop("series_id").join(runs, "run_id").select("series_id", "target_season", "team_name", "strength")
    fallback = rf.team_fallback.join(runs, "run_id").select(
        "series_id", "target_season", F.lit(None).cast("string").alias("team_name"), F.col("team_fallback").alias("strength"))
    return teams.unionByName(fallback)
