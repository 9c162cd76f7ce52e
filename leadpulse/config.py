"""Queue parameters and the clock that every time-dependent job reads."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QueueConfig:
    """Read-time priority settings.

    support_minutes: the oldest lead age the model was trained on; past it, odds decay.
    decay_per_hour: odds multiplier per hour past support.
    horizon_hours: leads older than this (total age) leave the queue.
    cap_hours: the decay stops accumulating after this many hours, keeping arithmetic finite.
    tiers: (name, minimum percent rank) from the top tier down; the rest is ``bottom_tier``.
    """

    support_minutes: float = 360.0
    decay_per_hour: float = 0.778
    horizon_hours: float = 24.0
    cap_hours: float = 18.0
    tiers: tuple = (("P1", 0.95), ("P2", 0.80), ("P3", 0.50))
    bottom_tier: str = "P4"

    @property
    def horizon_minutes(self) -> float:
        return self.horizon_hours * 60.0

    @property
    def cap_minutes(self) -> float:
        return self.cap_hours * 60.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training windows and label maturity."""

    label_maturity_days: int = 7
    holdout_days: int = 28
    validation_days: int = 28
    candidates: tuple = ("logistic_regression",)
    seed: int = 42
    extra: dict = field(default_factory=dict)


CLOCK_MODES = ("dataset", "fixed", "wall")

_STAMP = re.compile(
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?$"
)


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant; text without a zone is read as UTC. Anything else raises."""
    if not isinstance(text, str) or not _STAMP.match(text.strip()):
        raise ValueError(f"not an ISO-8601 instant: {text!r}")
    value = text.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(value)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def resolve_clock(lead_rows: DataFrame, mode: str = "dataset", at: str | None = None) -> datetime:
    """The queue's "now".

    dataset: the latest created_at in the raw lead rows (one small aggregate);
    fixed: the given instant; wall: the current time. The result is passed to plans
    as a literal, so the queue and every report of it agree on one instant.
    """
    if mode == "dataset":
        micros = lead_rows.agg(F.max(F.unix_micros("created_at"))).first()[0]
        if micros is None:
            raise ValueError("dataset clock needs at least one lead row")
        return from_micros(micros)
    if mode == "fixed":
        if at is None:
            raise ValueError("fixed clock needs an instant")
        return parse_instant(at)
    if mode == "wall":
        return datetime.now(timezone.utc)
    raise ValueError(f"unknown clock mode {mode!r}; expected one of {CLOCK_MODES}")


def from_micros(micros: int) -> datetime:
    """UTC instant from microseconds since the epoch (independent of any local zone)."""
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)


def instant_lit(value: datetime):
    """A Spark timestamp literal for an aware instant."""
    micros = int(round(as_utc(value).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: datetime) -> datetime:
    """Spark returns naive datetimes in the session zone (UTC here); make them aware."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
