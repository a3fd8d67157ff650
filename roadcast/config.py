"""Job parameters with their defaults.

Defaults: one-minute buckets, three lagged minutes from five neighbours, a
one-hour training lookback, seven speed classes of width 10, a seeded 60/40
split, no intercept and a 0.6 accuracy gate.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RoadConfig:
    bucket_seconds: int = 60          # aggregation bucket (window length and slide)
    lags: int = 3                     # minutes of history before each anchor
    positions: int = 5                # neighbours per target, target in the middle
    lookback_minutes: int | None = 60  # training history before as_of; None = all
    missing: float = -59.0            # value of an absent feature slot
    class_width: float = 10.0         # width of a speed class
    num_classes: int = 7              # classes 0 .. num_classes - 1
    clear_above: int = 3              # class above which the road is clear
    train_share: float = 0.6          # share of samples used for training
    seed: int = 11                    # seed of the repeatable split
    fit_intercept: bool = False       # models fit no intercept unless asked
    min_accuracy: float = 0.6         # publication gate, exclusive
    watermark_delay: str = "1 minute"  # streaming lateness allowance
    trigger: str = "5 seconds"        # streaming micro-batch interval

    def with_(self, **changes) -> "RoadConfig":
        return replace(self, **changes)

    @property
    def n_slots(self) -> int:
        return self.lags * self.positions


DEFAULT = RoadConfig()
