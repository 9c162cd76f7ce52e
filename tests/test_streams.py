"""Streams give the batch result whatever the micro-batches, and go on after a stop."""

import os

import pytest
from pyspark.sql import functions as F
from leadpulse.sources import tables
from leadpulse.streaming import monitor as STM
from leadpulse.streaming import waits as STW


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_each_window_appears_once_when_it_closes(spark, folder, tmp_path):
    history = tables.score_history(spark, folder)
    path, sink, checkpoint = (str(tmp_path / name) for name in ("history", "sink", "checkpoint"))
    middle = history.agg(F.percentile_approx(F.unix_micros("predicted_at"), 0.5)).first()[0]
    early = F.unix_micros("predicted_at") <= middle

    def run():
        STM.score_monitor_stream(spark, path, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
        return spark.read.parquet(sink)

    history.filter(early).coalesce(1).write.parquet(path)
    first = run().cache()
    last = first.agg(F.max(F.unix_micros("window_end"))).first()[0]
    assert 0 < last <= middle - 10 * 60_000_000
    history.filter(~early).coalesce(1).write.mode("append").parquet(path)
    closed = run()
    assert closed.count() == closed.select("window_start").distinct().count() > first.count()
    assert first.exceptAll(closed).isEmpty()
    counts = STM.monitor_windows(spark, sink, history).select("window_start", "scores", "leads", "versions")
    window = F.window("predicted_at", "5 minutes")["start"].alias("window_start")
    plain = history.groupBy(window).agg(F.count("*"), F.count_distinct("lead_id"), F.count_distinct("model_version"))
    assert same(counts, plain)


def test_missed_leads_are_written_once_and_a_stopped_watch_goes_on(spark, tmp_path, monkeypatch):
    # Made-up leads: "a" is scored at once, "b" after two days, "c" never, "d" has just arrived.
    def leads(*rows):
        return spark.createDataFrame(rows, "lead_id string, at string").select("lead_id", F.to_timestamp("at").alias("created_at"))

    def scores(*rows):
        return leads(*rows).withColumnRenamed("created_at", "predicted_at")

    rows, history, store, checkpoint = (str(tmp_path / name) for name in ("rows", "history", "store", "checkpoint"))

    def run():
        STW.wait_stream(spark, rows, history, store, checkpoint, 1).awaitTermination()
        STW.report_missed(spark, store)
        return {r["lead_id"]: (r["state"], r["wait"]) for r in STW.lead_waits(spark, store).collect()}

    leads(("a", "2026-01-01 10:00"), ("b", "2026-01-01 11:00"), ("old", "2025-12-31 09:00")).coalesce(1).write.parquet(rows)
    scores(("a", "2026-01-01 09:00"), ("a", "2026-01-01 10:03"), ("a", "2026-01-01 12:00")).coalesce(1).write.parquet(history)
    assert run() == {"a": ("scored", 3.0), "b": ("pending", None)}
    assert spark.read.parquet(f"{store}/missed").isEmpty()

    late = [("c", "2026-01-01 12:00"), ("d", "2026-01-03 10:30"), ("a", "2026-01-01 09:58"), ("a", "2026-01-01 09:58")]
    leads(*late).coalesce(1).write.mode("append").parquet(rows)
    scores(("b", "2026-01-03 11:00"), ("stranger", "2026-01-03 11:00")).coalesce(1).write.mode("append").parquet(history)
    with monkeypatch.context() as patch:
        patch.setattr(STW, "report_missed", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            run()
    for _ in range(2):
        assert run() == {"a": ("scored", 5.0), "b": ("missed", 2880.0), "c": ("missed", None), "d": ("pending", None)}
        assert sorted(r["lead_id"] for r in spark.read.parquet(f"{store}/missed").collect()) == ["b", "c"]
    hours = STW.hourly_waits(STW.lead_waits(spark, store))
    assert hours.filter("leads != scored + pending + missed").isEmpty()
