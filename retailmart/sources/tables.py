"""Versioned tables with atomic commits and snapshot reads.

Overwriting a directory in place exposes partial results and loses the old data if the job fails.
Instead, each write goes to a new directory and becomes visible once its manifest is committed::

    <root>/data/write=<id>/[<partition>=<value>/]part-*
    <root>/versions/0000000007.json

Data from earlier runs is never deleted. Concurrent writers are not supported.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.functions.times import to_epoch_days
from retailmart.operators.joins import lookup
from retailmart.sources.files import Location
from retailmart.sources.manifests import (
    commit_manifest,
    get_manifest_location,
    read_latest_manifest,
    read_manifest,
)

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ROWS_PER_FILE = 1_000_000

# This many same-generation directories in a partition are compacted into the next generation.
FOLDERS_PER_GENERATION = 16

# Dates or epoch days. Events can fall outside years 1-9999, which only epoch days can represent.
Partitions = Collection[date | int | None]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: schema, partitioning, data directories and last run ID."""

    version: int = 0
    schema: dict | None = None
    folders: Collection[str] = ()
    run: int | None = None
    partition_by: str | None = None


class Table:
    """A versioned table at a fixed path, optionally partitioned by date or sorted by a key.

    An instance reads the ``version`` that was current when it was created, plus its own writes.
    Writes accept an optional ``run``, a monotonically increasing ID committed with the data. A
    write whose run is already committed is a no-op, which makes retries idempotent. Directories
    written by these runs are compacted in tiers, so both the directory count and the write
    amplification grow only logarithmically with the number of runs.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Disable
    it to avoid the shuffle when writes affect only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        sorted_by: str | None = None,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self._format = file_format
        self._rebalance = rebalance
        self._sorted_by = sorted_by
        self._root = path = Location(spark.sparkContext, root)
        metadata = (
            read_latest_manifest(path)
            if version is None
            else read_manifest(path, version)
        )
        self._manifest = Manifest(**metadata)
        self.partition_by = partition_by or self._manifest.partition_by
        self._own_writes: set[str] = set()
        self._own_versions: list[int] = []

    @property
    def version(self) -> int:
        """The version this instance reads, or 0 before the first write."""
        return self._manifest.version

    @property
    def last_run(self) -> int | None:
        """The ID of the last committed run, if any."""
        return self._manifest.run

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def includes(self, run: int | None) -> bool:
        """Return whether this run, or a later one, has been committed."""
        return None not in (run, self._manifest.run) and run <= self._manifest.run

    def partitions(self) -> set[int | None]:
        """Return the non-empty partitions as epoch days."""
        return {_parse_partition(folder) for folder in self._manifest.folders}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self._load(
            self._manifest.folders if partitions is None else self._in(partitions)
        )

    def read_unshared(self, other: "Table") -> DataFrame:
        """Read the directories not referenced by ``other``, another version of this table."""
        return self._load(self._without(other._manifest.folders))

    def replace(self, rows: DataFrame, run: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, self._manifest.folders, run)

    def restart(self, rows: DataFrame, run: int | None = None) -> None:
        """Overwrite the table and reset its last run to ``run``, discarding any later runs."""
        self._commit(rows, self._write_files(rows), run)

    def append(self, rows: DataFrame, run: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, (), run)

    def append_apart(self, rows: DataFrame, delivery_id: Column) -> None:
        """Append ``rows`` in a single commit, writing separate files for each ``delivery_id``."""
        rows = self._in_stored_layout(rows)
        write_id = uuid4().hex
        data_dir = self._root / "data"
        partition_cols = ["write", *filter(None, [self.partition_by])]
        tagged_df = rows.withColumn(
            "write", F.concat_ws("_", F.lit(write_id), delivery_id)
        )
        tagged_df.hint("rebalance", *partition_cols).write.save(
            data_dir.url, self._format, "append", partition_cols
        )
        write_dirs = list(data_dir.entries(f"write={write_id}*"))
        self._own_writes.update(write_dirs)
        new_folders = [
            folder for name in write_dirs for folder in self._folders_of(name)
        ]
        self._commit(rows, [*self._manifest.folders, *new_folders], self._manifest.run)

    def replace_partitions(
        self, partitions: Partitions, rows: DataFrame, run: int | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``rows``. Other rows are unchanged."""
        self._write(rows, self._in(partitions), run)

    def file_counts(self) -> DataFrame:
        """Count the ``rows`` and data ``files`` in each partition, keyed by epoch ``day``."""
        per_file_df = (
            self.read().groupBy(self._day().alias("day"), "_metadata.file_path").count()
        )
        aggregates = F.sum("count").alias("rows"), F.count("*").alias("files")
        return per_file_df.groupBy("day").agg(*aggregates)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact only the partitions that have more files than their row count requires."""
        target_files = F.ceil(F.col("rows") / rows_per_file)
        plan = (
            self.file_counts()
            .filter(F.col("files") > target_files)
            .select("day", target_files)
            .toArrow()
        )
        if not plan.num_rows:
            return
        folders = self._in(plan["day"].to_pylist())
        rows = self._load(folders)
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        repartitioned_df = lookup(
            rows.select("*", self._day().alias("_day"), row_hash.alias("_place")),
            self.spark.createDataFrame(plan).toDF("_day", "_files"),
            "_day",
            match_nulls=True,
        ).repartition("_day", F.pmod("_place", "_files"))
        self._rewrite(folders, repartitioned_df.select(rows.columns))

    def superseded_folders(self) -> list[str]:
        """List write directories unused by the current version, for a retention policy to expire."""
        data_dir = self._root / "data"
        unreferenced_dirs = set(data_dir.entries("write=*")) - self._used_writes()
        return [(data_dir / name).url for name in sorted(unreferenced_dirs)]

    def remove_own_superseded(self) -> None:
        """Delete the files and versions that this instance wrote and has since replaced.

        Readers of those versions will fail. Use ``superseded_folders`` to find older data.
        """
        *superseded_versions, _ = self._own_versions or [None]
        for version in superseded_versions:
            get_manifest_location(self._root, version).remove()
        for write_dir in self._own_writes - self._used_writes():
            (self._root / f"data/{write_dir}").remove()
        self._own_writes &= self._used_writes()
        own_folders = {
            folder
            for write_dir in self._own_writes
            for folder in self._folders_of(write_dir)
        }
        for folder in own_folders.difference(self._manifest.folders):
            (self._root / f"data/{folder}").remove()

    def _day(self) -> Column:
        return F.unix_date(self.partition_by or F.lit(None).cast("date"))

    def _in(self, partitions: Partitions) -> list[str]:
        days = {
            to_epoch_days(day) if isinstance(day, date) else day for day in partitions
        }
        return [
            folder
            for folder in self._manifest.folders
            if _parse_partition(folder) in days
        ]

    def _without(self, folders: Collection[str]) -> list[str]:
        excluded = set(folders)
        return [folder for folder in self._manifest.folders if folder not in excluded]

    def _used_writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self._manifest.folders}

    def _load(self, folders: Collection[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been published at {self._root.url}")
        schema = StructType.fromJson(self._manifest.schema)
        data_dir = f"{self._root.url}/data"
        if not folders:
            return self.spark.read.load([], self._format, schema).limit(0)
        paths = [f"{data_dir}/{folder}" for folder in folders]
        read_schema = StructType(list(schema)).add("write", "string")
        return self.spark.read.load(
            paths, self._format, read_schema, basePath=data_dir
        ).select(schema.names)

    def _write(
        self, rows: DataFrame, dropped_folders: Collection[str], run: int | None
    ) -> None:
        if self.includes(run):
            return
        if retained_folders := self._without(dropped_folders):
            rows = self._in_stored_layout(rows)
        last_run = self._manifest.run if run is None else run
        self._commit(rows, [*retained_folders, *self._write_files(rows)], last_run)
        if run is not None:
            self._merge_generations()

    def _merge_generations(self) -> None:
        folder_groups = defaultdict(list)
        for folder in self._manifest.folders:
            folder_groups[_parse_generation(folder), _parse_partition(folder)].append(
                folder
            )
        folders_to_compact = defaultdict(list)
        for (generation, _), folders in folder_groups.items():
            if len(folders) >= FOLDERS_PER_GENERATION:
                folders_to_compact[generation] += folders
        for folders in folders_to_compact.values():
            self._rewrite(folders, self._arranged(self._load(folders), rebalance=True))

    def _rewrite(self, folders: Collection[str], rows: DataFrame) -> None:
        compacted_folders = self._save(rows, max(map(_parse_generation, folders)) + 1)
        self._commit(
            rows, [*self._without(folders), *compacted_folders], self._manifest.run
        )

    def _commit(self, rows: DataFrame, folders: list[str], run: int | None) -> None:
        schema = rows.schema.jsonValue()
        manifest = Manifest(self.version + 1, schema, folders, run, self.partition_by)
        commit_manifest(self._root, asdict(manifest))
        self._manifest = manifest
        self._own_versions.append(manifest.version)

    def _in_stored_layout(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        schema = StructType.fromJson(self._manifest.schema)
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self._root.url} holds {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(schema.names)

    def _arranged(self, rows: DataFrame, rebalance: bool) -> DataFrame:
        if self._sorted_by:
            return rows.orderBy(self._sorted_by)
        return (
            rows.hint("rebalance", *filter(None, [self.partition_by]))
            if rebalance
            else rows
        )

    def _write_files(self, rows: DataFrame) -> list[str]:
        return self._save(
            self._arranged(rows, self._rebalance and bool(self.partition_by)), 0
        )

    def _save(self, rows: DataFrame, generation: int) -> list[str]:
        write_dir = f"write={uuid4().hex}g{generation}"
        target = self._root / f"data/{write_dir}"
        rows.write.save(target.url, self._format, partitionBy=self.partition_by)
        self._own_writes.add(write_dir)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in (self._root / f"data/{write_dir}").entries("*=*")
        ]


def publish(
    rows: DataFrame,
    root: str,
    partition_by: str | None = None,
    sorted_by: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``root`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, root, partition_by, sorted_by=sorted_by)
    table.replace(rows)
    return table.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def get_distinct_days(rows: DataFrame, date_col: str) -> set[int | None]:
    """Collect the distinct values of a date column as epoch days, for partition pruning."""
    return {day for (day,) in rows.select(F.unix_date(date_col)).distinct().collect()}


def _parse_partition(folder: str) -> int | None:
    value = folder.partition("/")[2].rpartition("=")[2]
    return None if value in ("", NULL_PARTITION) else to_epoch_days(value)


def _parse_generation(folder: str) -> int:
    return int(folder.partition("/")[0].partition("g")[2] or 0)
