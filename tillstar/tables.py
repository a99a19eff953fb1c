"""File-based tables with an explicit schema, modified only through Spark's commit protocol.

Rows are replaced by dynamic partition overwrite: Spark stages the new files and replaces a
partition only after the whole job has succeeded. As a result, failed tasks and lost executors never
expose partial output, a table can be overwritten from its own rows, and jobs on different
partitions can run concurrently.
"""

from __future__ import annotations

import random
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstar.folders import Folder
from tillstar.session import (
    cluster_size,
    run_concurrently,
    default_setting,
    balanced_scans,
    limit_listing_tasks,
    materialize,
)

MAX_ROWS_PER_FILE = 10_000_000

_MARKER_FILE = "_TILLSTAR_TABLE"
_DEFAULT_PARTITION_COLUMN = "part"
_GLOB_CHARACTERS = set("*?[]{}\\")
# On a small cluster, AQE's defaults would have a single task write hundreds of low-volume days or
# an entire peak day.
_SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class WriteDistribution(Enum):
    """How rows are distributed across output files.

    ``BY_PARTITION`` rebalances each partition into a few files and splits large partitions.
    ``BY_RANGE`` also gives each file its own range of the sort key, at the cost of a sampling pass.
    ``AS_GIVEN`` is for callers that have already partitioned their data.
    """

    BY_PARTITION = auto()
    BY_RANGE = auto()
    AS_GIVEN = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. ``sort_by`` sets the sort order within each file.

    A null in a ``required`` column fails the write; ``optional`` columns may be omitted on write.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    spread: WriteDistribution = WriteDistribution.BY_PARTITION
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Table:
    """A table defined by ``spec`` and stored at ``<base_path>/<spec.name>``.

    The ``only`` argument is a partition filter that lists values of the last partition column.
    Files in other partitions are neither read nor modified. None selects the whole table.
    """

    def __init__(self, spark: SparkSession, base_path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{str(base_path).rstrip('/')}/{spec.name}")
        if _GLOB_CHARACTERS.intersection(self.folder.path):
            raise ValueError(
                f"Spark would read {self.folder.path} as a pattern, not as a folder."
            )
        # An unpartitioned table is stored as one partition so that dynamic overwrite still applies.
        self._levels = spec.partition_by or (_DEFAULT_PARTITION_COLUMN,)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    @property
    def data_path(self) -> str:
        """The data location for readers that know only the declared schema and partitioning."""
        return (
            self.folder.path
            if self.spec.partition_by
            else f"{self.folder.path}/{_DEFAULT_PARTITION_COLUMN}=all"
        )

    def exists(self) -> bool:
        return self.folder.exists(_MARKER_FILE)

    def create(self) -> Table:
        """Create the table if it does not exist. Fails if its directory has unrelated content."""
        if not self.exists():
            entries = self.folder.matching("*")
            if entries and not self.exists():
                raise FileExistsError(
                    f"{self.folder.path} is in use and is not a Tillstar table."
                )
            self.folder.touch(_MARKER_FILE)
        return self

    def has_files(self, only: Collection | None = None) -> bool:
        """Return False if the partitions were never written, so callers can skip a Spark job."""
        return bool(self._listing(only))

    def partitions(self) -> list[str]:
        """List the values of the last partition column that have a directory."""
        return [name.rpartition("=")[2] for name in self._listing(None)]

    def data_files(self, only: Collection | None = None) -> list[str]:
        """List the data files. Names are unique per write, so any data change alters the list."""
        return self._listing(only, "part-*")

    def written_since(self, previous_files: Collection[str]) -> list[str]:
        """List the :meth:`partitions` written since ``previous_files`` was captured."""
        partition_dirs = {
            file.rpartition("/")[0]
            for file in set(self.data_files()) - set(previous_files)
        }
        return sorted(
            {partition_dir.rpartition("=")[2] for partition_dir in partition_dirs}
        )

    def read(self, only: Collection | None = None) -> DataFrame:
        if only is None:
            paths = [self.folder.path] if self.exists() else []
        else:
            paths = [f"{self.folder.path}/{name}" for name in self._listing(only)]
        if not paths:
            return self.no_rows()
        reader = self.spark.read.format(self.spec.file_format).schema(self.schema)
        reader = reader.options(**self.spec.options, basePath=self.folder.path)
        with limit_listing_tasks(self.spark):
            return reader.load(paths).selectExpr(*self._quoted_names)

    def snapshot(self, among: Column | None = None) -> DataFrame:
        """Materialize a copy isolated from other writes, optionally filtered by ``among``."""
        with self._exclusively():
            return materialize(self._read_where(among), self.spec.name)

    def no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        with self._exclusively():
            self._append(df)

    def append_batch(
        self,
        df: DataFrame,
        batch_id: str,
        only: Collection | None = None,
        is_prior_attempt: Column | None = None,
    ) -> None:
        """Append rows with ``batch_id`` in the ``batch`` column, replacing any prior attempt.

        Rows from a prior attempt are matched on ``batch_id`` unless ``is_prior_attempt`` is given.
        """
        tagged = df.withColumn("batch", lit(batch_id))
        is_prior_attempt = (
            col("batch") == batch_id if is_prior_attempt is None else is_prior_attempt
        )
        with self._exclusively():
            if (
                self.has_files(only)
                and self.read(only).filter(is_prior_attempt).count()
            ):
                self._replace_where(tagged, is_prior_attempt, only)
            else:
                self._append(tagged)

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table. This operation is idempotent.

        ``among`` is a filter that must match every existing row that could share a key with ``df``.
        """
        with self._exclusively():
            existing = self._read_where(among)
            self._append(
                _anti_join_on_keys(df, existing, keys) if self.has_files() else df
            )

    def replace(self, df: DataFrame, only: Collection | None = None) -> None:
        """Overwrite the selected partitions with ``df``, truncating any that receive no rows."""
        self.create()
        with self._exclusively() if only is None else nullcontext():
            self._replace(df, only)

    def truncate(self) -> None:
        self.replace(self.no_rows())

    def replace_where(
        self, df: DataFrame, condition: Column, only: Collection | None = None
    ) -> None:
        """Replace the existing rows that match ``condition`` with ``df``."""
        with self._exclusively():
            self._replace_where(df, condition, only)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], only: Collection | None = None
    ) -> None:
        """Merge ``df`` on ``keys``, overwriting matched rows and inserting new ones."""
        with self._exclusively():
            updates = self._conformed(df)
            self._swap_in(
                _anti_join_on_keys(self.read(only), updates, keys).unionByName(updates)
            )

    def _read_where(self, condition: Column | None) -> DataFrame:
        return self.read() if condition is None else self.read().filter(condition)

    def _replace_where(
        self, df: DataFrame, condition: Column, only: Collection | None
    ) -> None:
        unchanged = self.read(only).filter(~condition.eqNullSafe(True))
        self._replace(unchanged.unionByName(self._conformed(df)), only)

    def _replace(self, df: DataFrame, only: Collection | None) -> None:
        previous_files = set(self.data_files(only))
        self._swap_in(df)
        # File names are unique per write, so a leftover file means its partition received no rows.
        stale_files = previous_files and previous_files.intersection(
            self.data_files(only)
        )
        stale_dirs = {file.rpartition("/")[0] for file in stale_files}
        run_concurrently(
            self.spark, *(partial(self._empty, stale_dir) for stale_dir in stale_dirs)
        )

    def _exclusively(self) -> AbstractContextManager:
        return self.create().folder.lock()

    @cached_property
    def _quoted_names(self) -> list[str]:
        return [f"`{name}`" for name in self.schema.names]

    def _conformed(self, df: DataFrame) -> DataFrame:
        missing_cols = set(self.spec.optional).difference(df.columns)
        select_exprs = []
        for column in self.schema:
            source = "NULL" if column.name in missing_cols else f"`{column.name}`"
            expr = f"CAST({source} AS {column.dataType.simpleString()})"
            if column.name in self.spec.required:
                null_error = (
                    f"raise_error('{self.spec.name}.{column.name} must not be null')"
                )
                expr = f"coalesce({expr}, {null_error})"
            select_exprs.append(f"{expr} AS `{column.name}`")
        return df.selectExpr(*select_exprs)

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.spec.spread is WriteDistribution.BY_PARTITION:
            return df.hint("rebalance", *self.spec.partition_by)
        if self.spec.spread is WriteDistribution.BY_RANGE:
            return df.repartitionByRange(*self.spec.partition_by, *self.spec.sort_by)
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._arranged(self._conformed(df))
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, *self.spec.sort_by)
        if not self.spec.partition_by:
            df = df.withColumn(_DEFAULT_PARTITION_COLUMN, lit("all"))
        writer = df.write.format(self.spec.file_format).partitionBy(*self._levels)
        return writer.options(**self.spec.options, maxRecordsPerFile=MAX_ROWS_PER_FILE)

    def _append(self, df: DataFrame) -> None:
        # A unique attempt directory stops this job from committing a killed job's leftover files.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.randrange(2**31)
        }
        self._save(df, "append", attempt_options)

    def _swap_in(self, df: DataFrame) -> None:
        self._save(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _save(self, df: DataFrame, mode: str, options: Mapping[str, object]) -> None:
        # Streaming micro-batches have their own SparkSession.
        spark = df.sparkSession
        target_size_mb = min(max(cluster_size(spark) // 2, 4), 128)
        with balanced_scans(spark), ExitStack() as stack:
            if self.spec.partition_by:
                stack.enter_context(default_setting(spark, _SMALLEST_TASK, "16k"))
                stack.enter_context(
                    default_setting(
                        spark, _ADVISORY_PARTITION_SIZE_KEY, f"{target_size_mb}m"
                    )
                )
            self._writer(df).options(**options).save(self.folder.path, mode=mode)

    def _empty(self, partition_dir: str) -> None:
        writer = self.no_rows().drop(*self._levels).write.format(self.spec.file_format)
        # Omit the table's options: a header would make the empty file look like an extract.
        writer.save(f"{self.folder.path}/{partition_dir}", mode="overwrite")

    def _listing(self, only: Collection | None, *child_globs: str) -> list[str]:
        """List existing partition directories, or the paths in them that match ``child_globs``."""
        if only is not None and not only:
            return []
        value_glob = "*" if only is None else "{" + ",".join(map(str, only)) + "}"
        parent_globs = [f"{column}=*" for column in self._levels[:-1]]
        return self.folder.matching(
            "/".join([*parent_globs, f"{self._levels[-1]}={value_glob}", *child_globs])
        )


def _anti_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    right_keys = right.select(*(col(key).alias(f"_{key}") for key in keys))
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], "left_anti"
    )
