"""Atomic output commits on plain files.

A job writes to a new, unreferenced directory, then records that directory in a small numbered
commit file. Readers resolve the latest commit, so they never see output from a failed or running
job, and nothing is overwritten in place. Each location is intended for one writer at a time; if a
concurrent writer commits first, the later commit fails.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from reelmart.sources import files


class CommitLog:
    """The numbered commit files of one output location, snapshotted on first read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_commits"
        self._number = None
        self._entry = None
        self._held = False

    def latest(self) -> dict | None:
        """Return the latest entry, or None if nothing has been committed."""
        if self._number is None:
            names = files.list_names(self._spark, self._folder)
            version = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
            if version:
                self._entry = json.loads(
                    files.read_text(self._spark, self._file(version))
                )
            self._number = version
        return self._entry

    def commit(self, entry: dict) -> None:
        """Append an entry. Raises ``FileExistsError`` if another writer committed first."""
        self.latest()
        if not self._held:
            self.write_entry(self._number + 1, entry)
            self._number += 1
        self._entry = entry

    @contextmanager
    def held(self) -> Iterator[None]:
        """Defer commits made in the block until it exits, and discard them if it raises."""
        previous_entry = self.latest()
        self._held = True
        try:
            yield
        finally:
            pending_entry, self._entry, self._held = self._entry, previous_entry, False
        if pending_entry is not previous_entry:
            self.commit(pending_entry)

    def write_entry(self, version: int, entry: dict) -> None:
        """Atomically write the commit file, making the commit visible to readers."""
        files.create_text_atomically(
            self._spark, self._file(version), json.dumps(entry, indent=1)
        )

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class VersionedOutput:
    """Output that each run fully replaces, such as published results or a fitted model."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._log = CommitLog(spark, path)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new output directory and commit it as the current release on success."""
        self._log.latest()
        release_name = f"release-{uuid4().hex}"
        yield f"{self._path}/{release_name}"
        self._log.commit({"release": release_name})

    def current(self) -> str:
        """Return the directory of the latest committed release."""
        entry = self._log.latest()
        if entry is None:
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        return f"{self._path}/{entry['release']}"
