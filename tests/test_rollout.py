"""A model rollout switches versions at one point, whatever fails around it."""

import os
import threading

import pytest

from leadpulse.operators import training
from leadpulse.plans import model


def test_a_lone_candidate_is_refitted_beside_its_comparison(spark, data_root, tmp_path, monkeypatch):
    both = threading.Barrier(2)

    def together(*_):
        both.wait(timeout=60)  # breaks if the refit waits for the comparison
        raise LookupError("side by side")

    monkeypatch.setattr(training, "candidate_results", together)
    monkeypatch.setattr(training, "calibrated_holdout", together)
    with pytest.raises(LookupError, match="side by side"):
        model.train_model(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
