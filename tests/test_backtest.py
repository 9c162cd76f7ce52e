"""Past queues don't depend on anything written later."""

import os

from pyspark.sql import functions as F

from leadpulse.operators.backtest import queue_backtest
from leadpulse.plans.context import LeadData


def test_later_rows_change_outcomes_only(spark, data_root):
    d = LeadData(spark, os.path.join(data_root, "sf0.001"))
    whole = {r.replayed_at: r for r in queue_backtest(d.lead_rows, d.score_history).collect()}
    middle = sorted(whole)[len(whole) // 2]
    leads = d.lead_rows.filter(F.col("created_at") <= F.lit(middle))
    scores = d.score_history.filter(F.col("predicted_at") <= F.lit(middle))
    cut = queue_backtest(leads, scores).collect()
    assert len(cut) in (len(whole) // 2, len(whole) // 2 + 1) and sum(r.queued for r in cut) > 0
    for r in cut:
        assert (r.queued, r.called) == (whole[r.replayed_at].queued, whole[r.replayed_at].called)


def test_last_replay_is_the_queue_at_that_moment(spark, data_root):
    d = LeadData(spark, os.path.join(data_root, "sf0.001"))
    last = queue_backtest(d.lead_rows, d.score_history).orderBy(F.desc("replayed_at")).first()
    then = d.lead_rows.filter(F.col("created_at") <= F.lit(last.replayed_at))
    known = d.score_history.filter(F.col("predicted_at") <= F.lit(last.replayed_at))
    queue = LeadData(spark, d.data_dir)
    queue.lead_rows = then
    rows = queue.queue(score_history=known, now=last.replayed_at).collect()
    assert last.queued == len(rows)
    assert last.called == sum(r.priority_tier in ("P1", "P2") for r in rows)


def test_no_scores_give_no_moments(spark, data_root):
    d = LeadData(spark, os.path.join(data_root, "odd"))
    assert queue_backtest(d.lead_rows, d.score_history.limit(0)).count() == 0
