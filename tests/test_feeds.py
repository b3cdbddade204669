"""Ingest, merge, landing and streaming jobs: idempotence and agreement with batch results."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paddock.operators import current
from paddock.operators.current import current_laps, latest_per_key
from paddock.plans import analysis_jobs, jobs
from paddock.sources import ingest, keyed_table
from paddock.sources.schemas import LAP_TIMING, TABLES
from paddock.sources.tables import read_table
from paddock.streaming import lap_stream, live_board


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lap_ingest_rerun_adds_nothing(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    first = ingest.lap_feed_ingest(spark, folder, scratch).count()
    again = ingest.lap_feed_ingest(spark, folder, scratch).count()
    assert first == again
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    distinct = read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing").dropDuplicates(["lap_id", "received_at"])
    assert first + quarantine.count() == distinct.count()


def test_merge_equals_current_laps(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    merged = ingest.lap_corrections_merge(spark, folder, scratch)
    expected = current_laps(read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing"))
    assert _sorted(merged.select(*expected.columns)) == _sorted(expected)


def test_landing_replay_is_idempotent(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = _sorted(ingest.incremental_session_landing(spark, folder, scratch))
    laps = read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing")
    ingest.land_sessions(spark, laps, scratch)
    again = _sorted(ingest.landed_laps(spark, scratch))
    assert first == again


def test_stream_landing_equals_batch_current_laps(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    streamed = lap_stream.lap_stream_landing(spark, folder, scratch)
    expected = current_laps(read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing")).select(
        *lap_stream.STREAM_COLUMNS
    )
    assert _sorted(streamed) == _sorted(expected)
    late = lap_stream.late_lap_report(spark, folder, f"{scratch}-late")
    assert late.where(F.col("late_rows") > F.col("total_rows")).count() == 0


def test_landing_ignores_what_a_stopped_batch_wrote(spark, data_root, scratch, monkeypatch):
    laps = read_table(spark, f"{data_root}/sf0.001/lap_timing.parquet", "lap_timing")
    ingest.land_sessions(spark, laps.where("season < 2024"), scratch)
    before = _sorted(ingest.landed_laps(spark, scratch))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "record", stop)
        ingest.land_sessions(spark, laps, scratch)
    assert before and _sorted(ingest.landed_laps(spark, scratch)) == before
    ingest.land_sessions(spark, laps, scratch)
    ingest.land_sessions(spark, laps, f"{scratch}-whole")
    assert _sorted(ingest.landed_laps(spark, scratch)) == _sorted(ingest.landed_laps(spark, f"{scratch}-whole"))


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_small_merge_rewrites_only_its_own_folders(spark, scratch):
    merge = lambda rows: keyed_table.merge_latest(
        spark, spark.createDataFrame(rows, "id long, version int, value string"), scratch, ["id"], "version", buckets=16)
    assert merge([]).count() == 0
    merge([(i, 1, "a") for i in range(200)])
    before = _files(f"{scratch}/rows")
    table = merge([(7, 2, None), (8, 0, "old")])
    assert sorted(table.collect()) == [(i, 2, None) if i == 7 else (i, 1, "a") for i in range(200)]
    after = _files(f"{scratch}/rows")
    assert len(before.items() - after.items()) == len({f.split("key_bucket=")[1].split("/")[0] for f in after.keys() - before})
    assert 1 <= len(before.items() - after.items()) <= 2
    assert spark.read.parquet(f"{scratch}/rows").count() == 200


def test_merge_stopped_while_it_replaces_folders_loses_nothing(spark, scratch, monkeypatch):
    rows = lambda version: spark.createDataFrame([(i, version) for i in range(50)], "id long, version int")
    schema = rows(1).schema
    keyed_table.merge_latest(spark, rows(1), scratch, ["id"], "version", buckets=4)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_table, "_replace_folders", stop)
        keyed_table.merge_latest(spark, rows(2), scratch, ["id"], "version", buckets=4)
    # As if the stop came after one old folder was deleted and before its new one was in place.
    next(Path(f"{scratch}/rows").glob("key_bucket=*")).rename(f"{scratch}/gone")
    expected = [(i, 2) for i in range(50)]
    assert sorted(keyed_table.read_keyed(spark, scratch, schema).collect()) == expected
    again = keyed_table.merge_latest(spark, rows(1).limit(1), scratch, ["id"], "version", buckets=4)
    assert sorted(again.collect()) == expected
    assert sorted(spark.read.parquet(f"{scratch}/rows").select("id", "version").collect()) == expected


LAP = {"series_id": 1, "season": 2025, "round": 1, "session_type": "Q", "car_number": 1, "lap_number": 1, "is_deleted": False,
       "lap_start_ts": "2025-03-01T10:00:00Z"}


def test_board_takes_back_corrected_laps_after_a_restart(spark, scratch):
    """Made-up laps: a best lap is deleted, one is given to another driver, and an old version comes late."""
    feed = f"{scratch}/lap_timing.parquet"

    def send(name, *laps):
        Path(f"{scratch}/{name}").write_text("\n".join(json.dumps(LAP | dict(
            zip(["lap_id", "received_at", "driver", "lap_time_us", "is_deleted"], lap))) for lap in laps))
        rows = spark.read.schema(LAP_TIMING).json(f"{scratch}/{name}")
        rows.coalesce(1).write.mode("append").parquet(feed)

    at = "2025-03-01T1{}:00:00Z".format
    board = lambda: {r.driver: (r.laps, r.best_lap_us, r.position)
                     for r in lap_stream.live_session_leaderboard(spark, scratch, f"{scratch}/out").collect()}
    send("a", (1, at(1), "AAA", 80, False), (2, at(1), "AAA", 90, False), (3, at(1), "BBB", 85, False),
         (4, at(1), "CCC", None, False), (5, at(1), None, 70, False), (6, at(1), "DDD", 85, False))
    assert board() == {"AAA": (2, 80, 1), "BBB": (1, 85, 2), "DDD": (1, 85, 2), "CCC": (1, None, None)}
    send("b", (1, at(3), "AAA", 80, True), (6, at(3), "CCC", 85, False))
    assert board() == {"AAA": (2, 90, 3), "BBB": (1, 85, 1), "CCC": (2, 85, 1)}
    send("c", (1, at(2), "AAA", 60, False))
    assert board()["AAA"] == (2, 90, 3)


def test_board_equals_batch_result(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    streamed = lap_stream.live_session_leaderboard(spark, folder, scratch)
    laps = current_laps(read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing")).where("driver is not null")
    expected = laps.groupBy("series_id", "season", "round", "session_type", "driver").agg(
        F.count("*").alias("laps"), F.min(F.when(~F.col("is_deleted"), F.col("lap_time_us"))).alias("best"))
    assert _sorted(streamed.drop("position")) == _sorted(expected)


def _made_up_laps(spark, count):
    """Made-up laps of one session, one row each."""
    made = {c: F.lit(v) for c, v in LAP.items()} | {
        "lap_id": F.col("id"), "driver": F.lit("AAA"), "lap_time_us": F.lit(90), "received_at": F.lit("2025-03-01T11:00:00Z")}
    return spark.range(count).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LAP_TIMING])


def test_many_small_files_make_one_micro_batch(spark, scratch):
    _made_up_laps(spark, 50).repartition(5).write.parquet(f"{scratch}/lap_timing.parquet")
    assert lap_stream.lap_stream_landing(spark, scratch, f"{scratch}/landing").count() == 50
    assert lap_stream.late_lap_report(spark, scratch, f"{scratch}/late").first().total_rows == 50
    for job in ("landing", "late"):
        assert [f.name for f in Path(f"{scratch}/{job}/_checkpoint/commits").glob("[0-9]*")] == ["0"]


def test_a_lap_keeps_its_latest_version_and_all_drivers_it_was_given_to(spark):
    laps = _made_up_laps(spark, 1)
    later = laps.withColumns({"driver": F.lit("BBB"), "received_at": F.col("received_at") + F.expr("interval 1 hour")})
    lap = live_board.lap_places(later.union(laps)).first()
    assert lap.latest.place.driver == "BBB" and sorted(p.driver for p in lap.places) == ["AAA", "BBB"]


def test_ingest_writes_one_file_a_folder(spark, scratch):
    _made_up_laps(spark, 400).repartition(8).write.parquet(f"{scratch}/lap_timing.parquet")
    assert ingest.lap_feed_ingest(spark, scratch, f"{scratch}/out").count() == 400
    assert len(list(Path(f"{scratch}/out/clean").rglob("*.parquet"))) == 1


def test_a_large_bucket_is_merged_by_several_tasks(spark, scratch, monkeypatch):
    tasks = []
    monkeypatch.setattr(keyed_table, "TASK_ROWS", 100)
    monkeypatch.setattr(keyed_table, "latest_per_key", lambda rows, *by: (
        tasks.append(rows.rdd.getNumPartitions()), latest_per_key(rows, *by))[1])
    rows = lambda version: spark.range(200).select("id", F.lit(version).alias("version"))
    keyed_table.merge_latest(spark, rows(2), scratch, ["id"], "version", buckets=1)
    merged = keyed_table.merge_latest(spark, rows(1), scratch, ["id"], "version", buckets=1)
    assert tasks == [8, 16] and sorted(merged.collect()) == [(i, 2) for i in range(200)]


@pytest.mark.parametrize("job, key", [(jobs.session_data_quality, "lap_id"), (analysis_jobs.tyre_adjusted_practice_pace, "series_id")])
def test_more_laps_are_dealt_over_more_tasks(spark, scratch, monkeypatch, job, key):
    monkeypatch.setattr(current, "TASK_ROWS", 10)
    _made_up_laps(spark, 370).write.parquet(f"{scratch}/lap_timing.parquet")
    for name in ("event_calendar", "session_results"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    plan = job(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert any(f"RepartitionByExpression [{key}" in line and line.rstrip().endswith("37") for line in plan.splitlines())
