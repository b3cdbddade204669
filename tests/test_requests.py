"""Batches of forecast requests: where the files go, and what a stopped batch leaves."""

from pathlib import Path

import pandas as pd
import pytest

from paddock.plans import forecast_jobs


def test_stopped_batch_goes_on_and_files_lie_under_their_prefix(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.01"
    record, blocks = forecast_jobs.record, []

    def stop_after_one(*args):
        if blocks:
            raise KeyboardInterrupt
        blocks.append(args)
        record(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(forecast_jobs, "record", stop_after_one)
        forecast_jobs.batch_forecast_requests(spark, folder, scratch, block_requests=1)
    finished = {r.request_id for r in forecast_jobs.finished_rows(
        spark, scratch, "requests", "request_id long").collect()}
    requests = {r.request_id: r for r in spark.read.parquet(f"{folder}/forecast_requests.parquet").collect()}
    files = lambda ids: {i: (f := Path(scratch, requests[i].output_prefix, "predictions.csv")).stat().st_mtime_ns for i in ids}
    before = files(finished)
    rows = forecast_jobs.batch_forecast_requests(spark, folder, scratch).toPandas()
    valid = {r.request_id for r in spark.read.parquet(f"{scratch}/validation").where("valid").collect()}
    assert finished and finished < valid and files(finished) == before
    assert set(rows.request_id) == valid and not rows.duplicated(["request_id", "driver"]).any()
    for i in valid:
        written = pd.read_csv(Path(scratch, requests[i].output_prefix, "predictions.csv"), keep_default_na=False)
        own = rows[rows.request_id == i].sort_values(["predicted_position", "driver"])
        assert written.driver.tolist() == own.driver.tolist()
        assert written.predicted_position.tolist() == pytest.approx(own.predicted_position.tolist())
        metrics = pd.read_csv(Path(scratch, requests[i].output_prefix, "metrics.csv"))
        assert list(metrics.columns) == ["mae", "spearman"] and len(metrics) == 1
        assert metrics.mae.notna()[0] == ("mae" in requests[i].metrics)


def test_blocks_do_not_grow_with_the_requests():
    assert [forecast_jobs.request_blocks(n, 1000) for n in (0, 1, 1001, 1_000_000)] == [0, 1, 2, 4]
