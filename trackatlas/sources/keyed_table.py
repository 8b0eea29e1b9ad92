"""Merge-on-read upserts on Parquet: each commit adds a directory; the latest row per key wins."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from trackatlas.sources.commits import CommitLog
from trackatlas.sources.files import list_names, generate_unique_name

# Compaction fan-in: this many directories of one generation are merged into one of the next, so
# the number of directories to scan grows logarithmically with the number of commits.
MERGE_WIDTH = 10

# Files are sorted by key, so key predicates can skip row groups of this size.
ROW_GROUP_BYTES = 8 << 20


class BatchMarker(NamedTuple):
    """Identifies a stream's micro-batch so that a table can commit it idempotently."""

    stream_id: str
    batch_id: int


class KeyedTable:
    """A single-writer table with one row per key and atomic commits.

    A commit writes only the changed rows. Files are immutable and never deleted, so readers get
    snapshot isolation and earlier versions stay readable. Without a key, rows are appended.

    ``part`` is a partition expression that enables partition pruning. Its values must be
    low-cardinality, path-safe and non-null, and must be derived from the key if there is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._part = part
        self._fields = StructType.fromDDL(schema).fields
        self._stored_schema = f"{schema}, version bigint, deleted boolean"
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the current table version, which equals the number of commits."""
        return self._log.last_number()

    def notes(self) -> dict:
        """Return the accumulated commit metadata; later values override earlier ones."""
        return self._log.read(self.version()).get("notes", {})

    def has_batch(self, batch: BatchMarker) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self.notes().get(batch.stream_id, -1) >= batch.batch_id

    def read(
        self,
        version: int | None = None,
        pick_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        pick_parts: Callable[[str], bool] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current or an earlier snapshot, with the ``version`` that wrote each row.

        The other arguments apply before commits are merged: ``pick_keys`` filters with a semi-join,
        ``pick_parts`` prunes partitions by value, and ``columns`` selects the non-key columns.
        Spark pushes down simple key predicates automatically.
        """
        commit = self._log.read(self.version() if version is None else version)
        rows = pick_keys(self._scan(commit.get("folders", []), pick_parts))
        if columns is not None:
            rows = rows.select(*self.key, *columns, "version", "deleted")
        if len(commit.get("folders", [])) > 1:
            rows = self._newest_rows(rows)
        return rows.where("NOT deleted").drop("deleted")

    def history(self) -> DataFrame:
        """Return all versions of each key since its last delete or the last table overwrite."""
        folders = []
        for commit in map(self._log.read, range(self.version(), 0, -1)):
            folders += commit.get("written", commit["folders"])
            if commit.get("is_whole", True):
                break
        rows = self._scan(folders)
        last_deletes = (
            rows.where("deleted")
            .groupBy(*self.key)
            .agg(F.max("version").alias("ended"))
        )
        joined = rows.join(last_deletes, self.key, "left")
        return joined.where("version > coalesce(ended, 0)").drop(
            "version", "deleted", "ended"
        )

    def upsert(
        self,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        notes: Mapping | None = None,
        batch: BatchMarker | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``. Keys must be unique across both."""
        changes = rows.withColumn("deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, notes, batch, keep_old=True)

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        batch: BatchMarker | None = None,
        earlier: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, storing ``earlier`` as its prior history."""
        self._commit(
            rows.withColumn("deleted", lit(False)), notes, batch, False, earlier
        )

    def _commit(
        self,
        changes: DataFrame,
        notes: Mapping | None,
        batch: BatchMarker | None,
        keep_old: bool,
        earlier: DataFrame | None = None,
    ) -> None:
        if batch is not None and self.has_batch(batch):
            return
        version = self.version() + 1
        previous_commit = self._log.read(version - 1)
        select_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        ]
        select_exprs.append(f"{version}L AS version")
        new_folders = [self._write_folder(changes.selectExpr(*select_exprs, "deleted"))]
        retained_folders = previous_commit.get("folders", []) if keep_old else []
        folders = self._merge_small_folders([*retained_folders, *new_folders])
        if earlier is not None:
            new_folders.append(
                self._write_folder(
                    earlier.selectExpr(*select_exprs, "false AS deleted")
                )
            )
        metadata = {**previous_commit.get("notes", {}), **(notes or {})}
        if batch is not None:
            metadata[batch.stream_id] = batch.batch_id
        commit_info = {"written": new_folders, "is_whole": not keep_old}
        self._log.write(version, {"folders": folders, "notes": metadata, **commit_info})

    def _merge_small_folders(self, folders: list[dict]) -> list[dict]:
        older = folders[:-MERGE_WIDTH]
        candidates = folders[-MERGE_WIDTH:]
        generation = candidates[-1]["generation"]
        if len(candidates) < MERGE_WIDTH or candidates[0]["generation"] != generation:
            return folders
        compacted = self._write_folder(
            self._newest_rows(self._scan(candidates)), generation + 1
        )
        return self._merge_small_folders([*older, compacted])

    def _write_folder(self, rows: DataFrame, generation: int = 0) -> dict:
        folder = {"name": generate_unique_name("rows"), "generation": generation}
        path = f"{self.path}/{folder['name']}"
        options = {"parquet.block.size": ROW_GROUP_BYTES}
        if self._part is None:
            sorted_rows = rows.sortWithinPartitions(*self.key) if self.key else rows
            sorted_rows.write.options(**options).parquet(path)
            return folder
        partitioned = rows.withColumn("part", self._part).hint("rebalance", "part")
        sorted_rows = partitioned.sortWithinPartitions("part", *self.key)
        sorted_rows.write.options(**options).partitionBy("part").parquet(path)
        split_names = (name.partition("=") for name in list_names(self.spark, path))
        return {
            **folder,
            "parts": [value for column, _, value in split_names if column == "part"],
        }

    def _scan(
        self, folders: list[dict], pick_parts: Callable[[str], bool] | None = None
    ) -> DataFrame:
        paths = []
        for folder in folders:
            path = f"{self.path}/{folder['name']}"
            if pick_parts is None or "parts" not in folder:
                paths.append(path)
            else:
                paths += [
                    f"{path}/part={value}"
                    for value in folder["parts"]
                    if pick_parts(value)
                ]
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        value_columns = ", ".join(name for name in rows.columns if name not in self.key)
        latest_row = expr(f"max_by(struct({value_columns}), version) AS newest")
        return rows.groupBy(*self.key).agg(latest_row).select(*self.key, "newest.*")
