"""A versioned commit log for publishing completed output atomically."""

import re

from pyspark.sql import SparkSession

from trackatlas.sources import files


class CommitLog:
    """JSON commit records, numbered from 1 and stored under ``<folder>/_commits``.

    A writer first writes its data to a new subdirectory, then references it in a commit record.
    Readers only follow commit records, so partial output from a failed writer is never visible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest commit version, or 0 if there is none. Unrelated files are ignored."""
        names = files.list_names(self._spark, f"{self._folder}/_commits")
        matches = filter(
            None, (re.fullmatch(r"([0-9]{10})\.json", name) for name in names)
        )
        return max((int(match[1]) for match in matches), default=0)

    def read(self, version: int) -> dict:
        """Read a commit record. Version 0 is the empty state before the first commit."""
        return files.read_json(self._spark, self._path(version)) if version else {}

    def write(self, version: int, record: dict) -> None:
        """Write a record. Raises ``FileExistsError`` if another writer committed this version."""
        files.write_json(
            self._spark, self._path(version), record, f"{self._folder}/_drafts"
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/_commits/{version:010d}.json"
