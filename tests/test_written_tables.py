"""Jobs that write tables, and sketches that are exact for small groups."""

from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.sources.sinks import write_metrics


def test_calendar_table_is_replaced(spark, data_root, scratch):
    path = f"{scratch}/calendar"
    first = jobs.calendar_current_version(spark, f"{data_root}/sf0.01", path).count()
    assert jobs.calendar_current_version(spark, f"{data_root}/sf0.01", path).count() == first
    assert first == spark.read.parquet(f"{data_root}/sf0.01/event_calendar.parquet").select("event_id").distinct().count()


def test_small_teams_are_counted_exactly(spark, data_root):
    folder = f"{data_root}/sf0.01"
    laps = spark.read.parquet(f"{folder}/lap_timing.parquet").where("team is not null")
    exact = laps.groupBy("team").agg(F.countDistinct("lap_id").alias("laps"))
    rows = jobs.team_lap_volume_approx(spark, folder).join(exact, "team").collect()
    assert rows and all(r.laps_est == r.laps if r.laps <= 1000 else abs(r.laps_est - r.laps) <= 0.02 * r.laps for r in rows)


def test_dynamic_writes_keep_other_groups(spark, scratch):
    rows = spark.createDataFrame([(1, 0.5, 0.1), (2, 0.7, 0.2)], "request_id long, mae double, spearman double")
    for k in (1, 2):
        write_metrics(rows.where(F.col("request_id") == k), scratch, "request_id", replace="dynamic")
    assert spark.read.option("header", True).csv(scratch).count() == 2
    write_metrics(rows.where("request_id = 1"), scratch, "request_id")
    assert spark.read.option("header", True).csv(scratch).count() == 1
