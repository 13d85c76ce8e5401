"""Immutable, versioned sets of tables that are published atomically.

Each release is written to its own folder and committed by atomically creating a small manifest
file. A reader resolves a release once and reads all tables from it, so it sees a consistent
snapshot even while the next release is being published. Tables are never renamed or deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sitedelta.sources import files
from sitedelta.sources.tables import read_table


@dataclass(frozen=True)
class Release:
    """A committed release, with the publisher's lineage metadata in ``made_from``."""

    spark: SparkSession
    number: int
    location: str
    made_from: Any

    def table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return read_table(self.spark, f"{self.location}/{name}")


class Releases:
    """Manages the releases at ``path``, numbered from 1. The store may be empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def latest_number(self) -> int:
        """Return the current release number, or 0 if there are no releases."""
        names = files.list_names(self.spark, f"{self.path}/_releases")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def get(self, number: int | None = None) -> Release:
        """Return the release with the given number, defaulting to the current release."""
        number = self.latest_number() if number is None else number
        if not files.exists(self.spark, self._entry(number)):
            raise FileNotFoundError(f"No release {number or 'yet'} at {self.path}")
        manifest = json.loads(files.read_text(self.spark, self._entry(number)))
        return Release(
            self.spark,
            number,
            f"{self.path}/{manifest['folder']}",
            manifest["made_from"],
        )

    @contextmanager
    def publishing(self, made_from: Any = None) -> Iterator[str]:
        """Yield the folder for the next release and commit it when the block succeeds.

        If another release was published concurrently, it stays current and this raises an error.
        """
        number = self.latest_number() + 1
        folder = f"release-{number:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{folder}"
        self._announce(number, folder, made_from)

    def restore(self, number: int) -> Release:
        """Roll back to an earlier release by republishing it under the next release number."""
        source_release = self.get(number)
        next_number = self.latest_number() + 1
        self._announce(
            next_number,
            source_release.location.rpartition("/")[2],
            source_release.made_from,
        )
        return self.get(next_number)

    def obsolete_folders(self, keep: int = 2) -> list[str]:
        """List folders for a retention job: aborted runs and all but the last ``keep`` releases."""
        latest = self.latest_number()
        retained_paths = {
            self.get(number).location for number in range(latest, 0, -1)[: max(keep, 1)]
        }
        names = files.list_names(self.spark, self.path)
        candidates = (
            name for name in names if "release-" < name < f"release-{latest + 1:06d}"
        )
        return sorted({f"{self.path}/{name}" for name in candidates} - retained_paths)

    def _entry(self, number: int) -> str:
        return f"{self.path}/_releases/{number:06d}.json"

    def _announce(self, number: int, folder: str, made_from: Any) -> None:
        manifest = json.dumps({"folder": folder, "made_from": made_from})
        files.create_text(self.spark, self._entry(number), manifest)
