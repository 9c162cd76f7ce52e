"""Shared inputs of the jobs: tables of one data folder plus the resolved clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.config import QueueConfig, from_micros, parse_instant
from leadpulse.operators.curate import curated_leads
from leadpulse.operators.priority import current_priority, horizon_lower_bound
from leadpulse.session import ensure_utc
from leadpulse.sources import tables


@dataclass
class LeadData:
    """Lazy handles on one folder's tables and the clock derived from them.

    clock_mode: 'dataset' (latest created_at), 'fixed' (``clock_at``) or 'wall'.
    """

    spark: SparkSession
    data_dir: str
    clock_mode: str = "dataset"
    clock_at: str | None = None
    queue_cfg: QueueConfig = QueueConfig()

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def lead_rows(self) -> DataFrame:
        return self.table("lead_rows")

    @cached_property
    def score_history(self) -> DataFrame:
        return self.table("score_history")

    @cached_property
    def curated(self) -> DataFrame:
        return curated_leads(self.lead_rows)

    @cached_property
    def _stats(self) -> tuple:
        """One pass over two columns: latest created_at and smallest capture age."""
        row = self.lead_rows.agg(
            F.max(F.unix_micros("created_at")).alias("mx"),
            F.min("minutes_since_abandonment").alias("mn"),
        ).first()
        return row["mx"], row["mn"]

    @cached_property
    def now(self) -> datetime:
        if self.clock_mode == "dataset":
            micros = self._stats[0]
            if micros is None:
                raise ValueError("dataset clock needs at least one lead row")
            return from_micros(micros)
        if self.clock_mode == "fixed":
            if self.clock_at is None:
                raise ValueError("fixed clock needs an instant")
            return parse_instant(self.clock_at)
        if self.clock_mode == "wall":
            from datetime import timezone

            return datetime.now(timezone.utc)
        raise ValueError(f"unknown clock mode {self.clock_mode!r}")

    def queue(
        self, cfg: QueueConfig | None = None, score_history: DataFrame | None = None, now: datetime | None = None
    ) -> DataFrame:
        """The call queue; other scores or another instant than the folder's may be given."""
        cfg, now = cfg or self.queue_cfg, now or self.now
        scores = self.score_history if score_history is None else score_history
        return current_priority(self.lead_rows, scores, now, cfg, horizon_lower_bound(now, self._stats[1], cfg))
