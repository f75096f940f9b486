"""Validated settings for training models and generating recommendation lists."""

from dataclasses import dataclass
from itertools import product

from marquee.functions.ratings import COLD_START_THRESHOLD

LIST_LENGTH = 10


@dataclass(frozen=True, order=True)
class AlsSettings:
    """Hyperparameters for non-negative, explicit-feedback ALS."""

    rank: int = 50
    reg_param: float = 0.1
    max_iter: int = 15
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1:
            raise ValueError("rank and max_iter must be at least 1")
        if not self.reg_param >= 0:
            raise ValueError(f"reg_param must not be negative, got {self.reg_param}")


# Hyperparameter search grid: every combination of rank, reg_param and max_iter.
TUNING_GRID = tuple(
    AlsSettings(*params) for params in product((10, 30, 50), (0.01, 0.1, 0.5), (10, 15))
)


@dataclass(frozen=True)
class ListSettings:
    """Settings for generating per-user recommendation lists from a model.

    Each list is selected from a candidate pool of the user's top `length * overfetch` predictions.
    `overfetch` defaults to 3, or 5 for hybrid lists. A hybrid score weights the prediction by
    `alpha` and the genre similarity by `1 - alpha`.
    """

    length: int = LIST_LENGTH
    hybrid: bool = False
    alpha: float = 0.7
    overfetch: int | None = None
    cold_threshold: int = COLD_START_THRESHOLD

    def __post_init__(self):
        if self.length < 1 or (self.overfetch is not None and self.overfetch < 1):
            raise ValueError("length and overfetch must be at least 1")
        if not 0 <= self.alpha <= 1:
            raise ValueError(f"alpha must be between 0 and 1, got {self.alpha}")

    @property
    def pool(self) -> int:
        return self.length * (self.overfetch or (5 if self.hybrid else 3))
