"""Job parameter validation and derived values."""

import math
from dataclasses import dataclass
from numbers import Integral, Real


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is a finite positive number."""
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 < value < math.inf
    ):
        raise ValueError(f"{name} must be a finite number above 0, got {value!r}")


def require_count(name: str, value: int, at_least: int = 0) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer greater than or equal to ``at_least``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < at_least:
        raise ValueError(
            f"{name} must be an integer of at least {at_least}, got {value!r}"
        )


def require_choice(name: str, value: str, *choices: str) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


def require_path(name: str, value: str) -> None:
    """Raise ``ValueError`` for a missing path, which would resolve to the file system root."""
    if not isinstance(value, str) or not value:
        raise ValueError(f"{name} must be a path, got {value!r}")


def require_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is in (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must lie in (0, 1], got {value!r}")


@dataclass(frozen=True)
class FrequentItemParams:
    """Support threshold and error bounds for frequent item sampling.

    An item is frequent if its relative frequency in the stream is at least ``phi``. Sticky sampling
    may also report items with a frequency as low as ``phi - eps``, and misses a frequent item with
    probability at most ``delta``.
    """

    phi: float
    eps: float
    delta: float

    def __post_init__(self) -> None:
        if not 0 < self.eps < self.phi <= 1:
            raise ValueError(
                f"0 < eps < phi <= 1 must hold, got eps={self.eps}, phi={self.phi}"
            )
        if not 0 < self.delta < 1:
            raise ValueError(f"delta must lie in (0, 1), got {self.delta}")

    @property
    def reservoir_size(self) -> int:
        """The sample size at which a frequent item is expected to be drawn at least once."""
        return math.ceil(1 / self.phi)

    @property
    def stream_admissions(self) -> float:
        """The target sample size for sticky sampling over a stream of known length."""
        return math.log(1 / (self.phi * self.delta)) / self.eps

    @property
    def batch_admissions(self) -> float:
        """The target sample size per batch for sticky sampling over a stream of unknown length."""
        return math.log(1 / self.delta) / self.eps

    def sticky_threshold(self, length: int) -> float:
        """Return the minimum sticky sampling count required to report an item."""
        return (self.phi - self.eps) * length
