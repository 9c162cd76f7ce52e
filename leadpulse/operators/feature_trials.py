"""Which inputs earn their place: the linear model refitted without each one, and with each column
that it leaves out, compared on leads that no fit has seen.

All inputs are encoded once. A trial then uses its part of the encoded vector, which is the same
vector that it would have had alone, as no column's encoding depends on another's. So all trials
are fitted in the same few passes over the leads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.logistic import Layout, fit_parts, packed
from leadpulse.functions.redraws import redrawn_precision
from leadpulse.operators import model as M
from leadpulse.operators.features import feature_reference, lead_features
from leadpulse.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from leadpulse.session import reliable_checkpoint

BASELINE = "baseline"
#: Lead columns that the model leaves out.
LEFT_OUT = ("price", "expected_margin", "price_comparisons_last_7d", "city")


def trial_inputs() -> dict[str, list[str]]:
    """Name of each trial and the columns that it uses."""
    trials = {BASELINE: FEATURES}
    trials |= {f"without {f}": [c for c in FEATURES if c != f] for f in FEATURES}
    return trials | {f"with {c}": [*FEATURES, c] for c in LEFT_OUT}


def trial_scores(split_rows: DataFrame, trials: dict[str, list[str]]) -> DataFrame:
    """``name`` of the trial, ``lead_id``, outcome ``y`` and score ``s`` of every validation lead."""
    reference = reliable_checkpoint(feature_reference(split_rows.filter("split = 'train'")))
    known = split_rows.filter(F.col("split").isin("train", "validation")).withColumn("city", F.coalesce("city", F.lit("Unknown")))
    keep = ["split", "completed_purchase", "_price_filled", *LEFT_OUT[1:]]
    rows = reliable_checkpoint(lead_features(known, reference, keep).withColumnRenamed("_price_filled", "price"))
    train = M.with_balanced_weights(rows.filter("split = 'train'"))

    categorical, numeric = [*CATEGORICAL_FEATURES, "city"], [*NUMERIC_FEATURES, *LEFT_OUT[:3]]
    encoder = M.fit_encoding(train, categorical=categorical, numeric=numeric)
    layout = Layout([size + 1 for size in encoder.stages[2].categorySizes], len(numeric))
    place, end = {}, 0
    for c, width in zip([*categorical, *numeric], [*layout.levels, *[1] * layout.numbers], strict=True):
        place[c] = range(end, end + width)
        end += width
    parts = [np.isin(np.arange(layout.width), [at for c in inputs for at in place[c]]) for inputs in trials.values()]

    codes = F.array(*[F.col(f"{c}__idx").cast("int") for c in categorical]).alias("codes")
    numbers = vector_to_array("scaled").alias("numbers")
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(classes) == 1:  # nothing to learn: every lead is of that class
        weights = np.zeros((layout.width + 1, len(parts)))
        weights[-1] = np.inf if classes[0] else -np.inf
    else:
        blocks = packed(encoder.transform(train), codes, numbers, F.col("label"), F.col("weight")).persist()
        weights = fit_parts(blocks, layout, parts)
        blocks.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, values = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("codes", "numbers"))
            x = layout.vectors(known, values)
            found = 1.0 / (1.0 + np.exp(-(x[:, :-1] @ weights[:-1] + weights[-1])))
            columns = [batch.column("lead_id"), batch.column("y"), *map(pa.array, found.T)]
            yield pa.RecordBatch.from_arrays(columns, ["lead_id", "y", *[f"s_{i}" for i in range(len(parts))]])

    known = encoder.transform(rows.filter("split = 'validation'")).select("lead_id", F.col("completed_purchase").alias("y"), codes, numbers)
    kinds = ", ".join(["lead_id string", "y int", *[f"s_{i} double" for i in range(len(parts))]])
    scores = [F.struct(F.lit(name).alias("name"), F.col(f"s_{i}").alias("s")) for i, name in enumerate(trials)]
    return reliable_checkpoint(known.mapInArrow(score, kinds).select("lead_id", "y", F.inline(F.array(*scores))))


def feature_trials(split_rows: DataFrame, trials: dict[str, list[str]] | None = None, redraws: int = 200) -> DataFrame:
    """One row per trial (by default all, else at least the baseline): average precision on
    validation, its gain over the baseline, and how much that gain varies if the validation leads
    are redrawn. The holdout is not touched."""
    trials = trials or trial_inputs()
    scores = trial_scores(split_rows, trials)
    redrawn = redrawn_precision(scores, redraws)
    rows = []
    for name, inputs in trials.items():
        noise = float(np.nanstd(redrawn[name] - redrawn[BASELINE])) if np.isfinite(redrawn[name]).any() else None
        rows.append((name, len(inputs), noise))
    noise = scores.sparkSession.createDataFrame(rows, "name string, inputs int, noise double")
    rates = scores.groupBy("name").agg(F.avg("y").alias("base_rate"))
    found = M.grouped_metrics(scores, ["name"]).join(rates, "name").join(F.broadcast(noise), "name")
    found = found.crossJoin(found.filter(F.col("name") == BASELINE).select(F.col("pr_auc").alias("known")))
    gain = F.col("pr_auc") - F.col("known")
    return found.select(F.col("name").alias("trial"), "inputs", F.col("rows").alias("leads"), "base_rate", "pr_auc", gain.alias("gain"), "noise")
