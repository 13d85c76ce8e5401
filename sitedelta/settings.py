"""Comparison settings: version labels, site definition and significance threshold."""

from dataclasses import dataclass
from typing import NamedTuple

SIGNIFICANT_PERCENT = 20.0
SESSION_TIMEOUT_SEC = 1800


class Versions(NamedTuple):
    """Labels of the baseline version and the version compared against it.

    Result columns named ``v1_*`` or ``*_a`` describe ``base`` and those named ``v2_*`` or
    ``*_b`` describe ``other``, regardless of the labels.
    """

    base: str
    other: str


V1_V2 = Versions("v1", "v2")


@dataclass(frozen=True)
class Site:
    """Defines a site's internal URLs by host prefix or Java regex.

    Prefer ``host``, because a prefix filter is pushed down to the Parquet scan and a regex is not.
    """

    host: str | None = None
    pattern: str | None = None

    def __post_init__(self) -> None:
        if (self.host is None) == (self.pattern is None):
            raise ValueError("A site takes either a host or a pattern")
