"""Parquet tables with exactly-once batch writes.

Each write creates one subdirectory, named after its batch ID and committed by a rename. Writes are
idempotent, and ``read(before=n)`` returns a table as of the start of batch ``n``. Together these make a
micro-batch safe to retry after a failure, however many tables it writes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructType, TimestampType

from tillstream.frames import literal_df
from tillstream.session import session_defaults
from tillstream.sources.folders import Folder

DELETED_COLUMN = "is_deleted"

# Spark's default Parquet timestamp type has no column statistics, which prevents data skipping on time filters.
_TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Keep pages small: a filtered scan reads whole pages and compares every row read with each key in the filter.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_MAX_FILTERED_KEYS = 512


class PlainTable:
    """A directory that any Parquet reader can read and that exposes only its current version.

    A new version is staged in the hidden ``_versions`` subdirectory and then swapped in, entry by entry. An
    interrupted swap is completed the next time the table is used. Replaced entries remain in
    ``_versions/<number>/old`` until the table's owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._versions = Folder(spark, f"{self.folder.path}/_versions")

    def last_batch(self) -> int:
        """Return the current version number, or -1 if there is none."""
        return max(map(int, self._versions.names()), default=-1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether version ``batch_id`` has been committed."""
        return self._versions.exists(str(batch_id))

    def read(self) -> DataFrame:
        """Read the current version."""
        self.finish_swap()
        if self.schema and not self.folder.exists():
            return literal_df(self.spark, [], self.schema)
        return self.spark.read.load(
            self.folder.require("table").path, "parquet", self.schema
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        with self.staged(batch_id) as path:
            _append_parquet(rows, path)

    @contextmanager
    def staged(
        self, batch_id: int | None = None, replaces: Collection[str] | None = None
    ) -> Iterator[str]:
        """Yield a staging path. On success, its contents replace the entries in ``replaces`` (default: all)."""
        self.finish_swap()
        with self._versions.staged(
            str(self.last_batch() + 1 if batch_id is None else batch_id)
        ) as path:
            yield f"{path}/new"
            version_dir = Folder(self.spark, path)
            version_dir.create("old")
            for name in self.folder.names():
                if replaces is None or name in replaces:
                    version_dir.create(f"replaces/{name}")
        self.finish_swap()

    def finish_swap(self) -> None:
        """Swap in the latest committed version if it is not yet fully visible."""
        folder = self.folder
        version_dir = f"_versions/{self.last_batch()}"
        if not folder.exists(version_dir) or folder.exists(f"{version_dir}/swapped"):
            return
        to_archive = set(folder.names(f"{version_dir}/replaces")) - set(
            folder.names(f"{version_dir}/old")
        )
        to_publish = set(folder.names(f"{version_dir}/new"))
        for name in sorted(to_archive | to_publish):
            if name in to_archive:
                folder.move(name, f"{version_dir}/old/{name}")
            if name in to_publish:
                folder.move(f"{version_dir}/new/{name}", name)
        folder.create(f"{version_dir}/swapped")


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.fields = StructType.fromDDL(schema).fields
        self.columns = [field.name for field in self.fields]

    def last_batch(self, before: int | None = None) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max(self._batches(before), default=-1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.exists(f"batch={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._scan([f"batch={batch_id}"], self.schema)

    def staged(self, batch_id: int) -> AbstractContextManager[str]:
        """Provide a staging directory for the batch's Parquet files, and commit it on success."""
        return self.folder.staged(f"batch={batch_id}")

    def _declared(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.fields]

    def _write(self, rows: DataFrame, batch_id: int, **options: str) -> None:
        if not self.has_batch(batch_id):
            with self.staged(batch_id) as path:
                _append_parquet(rows, path, **options)

    def _batches(self, before: int | None = None) -> list[int]:
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _scan(self, subdirs: Sequence[str], schema: str) -> DataFrame:
        if not subdirs:
            return literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{subdir}" for subdir in subdirs)
        )


class AppendTable(_BatchedTable):
    """An append-only table. Any Parquet reader can read it and will see ``batch`` as a partition column."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, unless this batch has already been committed."""
        self._write(rows.select(*self._declared()), batch_id)

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all rows, optionally with the ID of the batch that wrote them."""
        df = self._scan(
            [""] if self.folder.exists() else [], f"{self.schema}, batch bigint"
        )
        return df if with_batch else df.drop("batch")


class SnapshotTable(_BatchedTable):
    """A table in which each batch writes a full snapshot. The previous one stays readable until the batch commits."""

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``rows`` as a new snapshot, using the next batch ID by default."""
        self._write(
            rows.select(*self._declared()),
            self.last_batch() + 1 if batch_id is None else batch_id,
        )

    @contextmanager
    def staged(self, batch_id: int) -> Iterator[str]:
        """Yield a staging path for the next snapshot. Of the snapshots this instance wrote, retain the last two."""
        with super().staged(batch_id) as path:
            yield path
        for expired_id in self._batches(before=batch_id)[:-1]:
            self.folder.discard_own(f"batch={expired_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the start of batch ``before``."""
        return self._scan(
            [f"batch={batch_id}" for batch_id in self._batches(before)[-1:]],
            self.schema,
        )


class _Layer(NamedTuple):
    """A :class:`KeyedTable` subdirectory: one batch, or batches up to ``last_batch`` compacted ``folds`` times."""

    last_batch: int
    folds: int

    @classmethod
    def parse(cls, name: str) -> _Layer:
        prefix, _, last_batch = name.partition("=")
        return cls(
            int(last_batch),
            0 if prefix == "batch" else int(prefix.removeprefix("fold")),
        )

    @property
    def name(self) -> str:
        return (
            f"fold{self.folds}={self.last_batch}"
            if self.folds
            else f"batch={self.last_batch}"
        )


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes. Null is a valid key.

    A batch writes only the rows it changes, and readers take the latest change per key. To keep reads fast,
    every 8 batches are compacted into one layer, every 8 of those layers are compacted again, and so on.
    """

    FOLD = 8

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._stored_schema = f"{schema}, {DELETED_COLUMN} boolean, changed_in bigint"
        # Rows are stored sorted by these keys, so selective lookups can skip unrelated files and pages.
        sortable_types = (
            (TimestampType(), LongType()) if len(keys) == 1 else (TimestampType(),)
        )
        self._order = [
            field.name
            for field in self.fields
            if field.name in keys and field.dataType in sortable_types
        ]
        self._options = _SMALL_PAGE_OPTIONS if self._order else {}

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes``, deleting the keys where ``is_deleted`` is true. Expects at most one row per key."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        changed_in = lit(batch_id).cast("bigint").alias("changed_in")
        df = changes.select(
            *self._declared(), is_deleted.alias(DELETED_COLUMN), changed_in
        )
        self._write(
            df.sortWithinPartitions(*self._order) if self._order else df,
            batch_id,
            **self._options,
        )
        self._fold(before=batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before``. Key filters are pushed down."""
        layers = self._live_layers(before)
        changes = self._changes(layers)
        latest_changes = self._latest(changes) if len(layers) > 1 else changes
        return latest_changes.filter(~col(DELETED_COLUMN)).select(*self.columns)

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose key is in the single-column ``keys_df``.

        The table must have a single integer key. Up to 512 keys are pushed down as a filter, so only their
        pages are read. With more keys, the table is scanned once.
        """
        (key,) = self.keys
        df = self.read(before)
        keys_df = keys_df.toDF(key).dropna().distinct()
        if (
            self._layers(before)
            and len(key_rows := keys_df.take(_MAX_FILTERED_KEYS + 1))
            <= _MAX_FILTERED_KEYS
        ):
            # Use OR because, for a long IN list, Parquet's page index would use only the min and max values.
            df = df.filter(
                " OR ".join(f"`{key}` = {value:d}" for (value,) in key_rows) or "false"
            )
        return df.join(keys_df, key, "left_semi")

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_cols = [column for column in changes.columns if column not in self.keys]
        latest_values = max_by(struct(*value_cols), "changed_in").alias("last")
        return (
            changes.groupBy(*self.keys).agg(latest_values).select(*self.keys, "last.*")
        )

    def _layers(self, before: int | None) -> list[_Layer]:
        """List the layers preceding batch ``before``, in descending order of batch ID and compaction level."""
        layers = map(_Layer.parse, self.folder.names())
        return sorted(
            (layer for layer in layers if before is None or layer.last_batch < before),
            reverse=True,
        )

    def _live_layers(self, before: int | None) -> list[_Layer]:
        """List the layers a reader needs. A compacted layer supersedes all older layers of a lower level."""
        live_layers: list[_Layer] = []
        for layer in self._layers(before):
            if not live_layers or layer.folds >= live_layers[-1].folds:
                live_layers.append(layer)
        return live_layers

    def _changes(self, layers: Sequence[_Layer]) -> DataFrame:
        return self._scan([layer.name for layer in layers], self._stored_schema)

    def _fold(self, before: int) -> None:
        live_layers = self._live_layers(before)
        for superseded in set(self._layers(before)) - set(live_layers):
            self.folder.discard_own(superseded.name)
        while (
            len(live_layers) >= self.FOLD
            and live_layers[0].folds == live_layers[self.FOLD - 1].folds
        ):
            with self.folder.staged(
                _Layer(live_layers[0].last_batch, live_layers[0].folds + 1).name
            ) as path:
                df = self._latest(self._changes(live_layers[: self.FOLD]))
                _append_parquet(
                    df.orderBy(*self._order) if self._order else df,
                    path,
                    **self._options,
                )
            live_layers = self._live_layers(before)


def _append_parquet(rows: DataFrame, path: str, **options: str) -> None:
    with session_defaults(rows.sparkSession, _TIMESTAMP_STATS_CONF):
        rows.write.mode("append").options(**options).parquet(path)
