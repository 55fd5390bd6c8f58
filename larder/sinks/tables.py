"""Catalog tables and their write modes: append, full overwrite, partition overwrite and merge.

Parquet tables are not transactional. Wherever an interruption could lose or duplicate rows, new data is first
staged next to the table with a marker identifying the operation, so the next job to open the table can complete
the write. Existing data files are only ever deleted by Spark's own overwrites.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.dates import is_in_dates
from larder.operators.columns import quoted
from larder.operators.joins import join_lookup
from larder.schemas import TableLayout
from larder.session import clone_session
from larder.sinks.partitioning import (
    rebalance_partitions,
    find_dates_with_rows,
    write_and_find_missing_dates,
)
from larder.sources.catalog import partition_columns, partition_dates
from larder.storage import HIGH_COMPRESSION_CODEC, Folder, UniqueFolder, ScratchSpace

log = logging.getLogger(__name__)

_ADDS_FILES = "_ADDS_FILES"
_STAGED_MARKER = "_STAGED"
_REPLACES_TABLE = "_REPLACES_TABLE"
_PUBLISHED = "_PUBLISHED"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 128

# Marks staged files that must be copied one-to-one. These settings make Spark read each file in a separate task.
_KEEPS_FILES = "_KEEPS_FILES"
_WHOLE_FILE_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_literal(location)}"
    )


@dataclass(frozen=True)
class Table:
    """A catalog table, named ``table`` or ``database.table``.

    Input columns are matched by name. If the table is partitioned, the first partition column is a date.
    """

    spark: SparkSession
    name: str
    layout: TableLayout

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Open or create the table, and complete any staged writes left by interrupted jobs.

        A new table picks up any data files already at its location, so a warehouse can be reopened
        even with a session-scoped catalog.
        """
        table = cls(spark, name, layout)
        if not spark.catalog.tableExists(table._sql_name):
            table._create(file_format, options or {})
        elif (
            layout.partition_by
            and partition_columns(spark, table._sql_name) != layout.partition_by
        ):
            # With mismatched partitioning, a partition overwrite would also replace unrelated rows.
            raise ValueError(
                f"{name} exists, but is not partitioned by {', '.join(layout.partition_by)}"
            )
        table._finish_writes()
        return table

    @classmethod
    def find(cls, spark: SparkSession, name: str, layout: TableLayout) -> Table | None:
        """Open the table if it exists in the catalog or in storage; otherwise return None."""
        table = cls(spark, name, layout)
        exists = (
            spark.catalog.tableExists(table._sql_name)
            or Folder(spark, table._folder_in_database()).exists()
        )
        return cls.ensure(spark, name, layout) if exists else None

    def read(self) -> DataFrame:
        """Read the table's current rows, including those written by other sessions."""
        self.refresh()
        return self.spark.table(self._sql_name)

    def refresh(self) -> None:
        """Refresh cached metadata so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self._sql_name)

    @property
    def columns(self) -> list[str]:
        return self.spark.table(self._sql_name).columns

    @property
    def date_column(self) -> str:
        return self.layout.partition_by[0]

    @property
    def location(self) -> str:
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._sql_name} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["location"]

    def partitions(self) -> list[date]:
        """Return the partition dates registered in the catalog, including empty partitions."""
        return sorted(
            {
                row[0]
                for row in partition_dates(
                    self.spark, self._sql_name, self.date_column
                ).collect()
            }
        )

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting any files. The new columns are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} ADD COLUMNS ({_format_columns_ddl(columns)})"
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` to the table. This is not idempotent: appending twice duplicates the rows.

        Pass ``rebalance=False`` to skip the shuffle if the input is already clustered by partition.
        """
        _allow_unsorted_writes(df.sparkSession)
        self._arranged(df, rebalance).write.insertInto(self._sql_name)

    def append_once(self, df: DataFrame, commit_log: Folder) -> None:
        """Append ``df`` to a Parquet table with one partition column, exactly once per ``commit_log`` folder.

        Files are staged, recorded in the commit log, then moved into the table. A retry only moves remaining files.
        """
        if log_entries := commit_log.children():
            self._move_in(
                Folder(self.spark, f"{self._staging_folder}/{log_entries[0].name}")
            )
            return
        staging_dir = UniqueFolder(self.spark, self._staging_folder)
        aligned_df = self._arranged(df.to(self.read().schema), rebalance=True)
        aligned_df.write.partitionBy(self.date_column).parquet(
            staging_dir.uri, compression=HIGH_COMPRESSION_CODEC
        )
        commit_log.set_marker(staging_dir.name)
        self._commit(staging_dir, _ADDS_FILES)

    def replace(self, df: DataFrame, gathered: DataFrame | None = None) -> None:
        """Overwrite the entire table with ``df``. Existing rows are preserved if computing ``df`` fails.

        ``gathered`` holds extra rows already clustered by partition, which go into the same write without a shuffle.
        """
        output_df = self._arranged(df, rebalance=True)
        if gathered is not None:
            output_df = self._arranged(gathered, rebalance=False).union(output_df)
        if self.read().isEmpty():
            self._overwrite(output_df, "STATIC")
            return
        staging_dir = self._stage(output_df, rebalance=False)
        if gathered is not None:
            staging_dir.set_marker(_KEEPS_FILES)
        self._commit(staging_dir, _REPLACES_TABLE)

    def replace_partitions(
        self,
        df: DataFrame,
        dates: Collection[date] | DataFrame = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``dates`` that received no rows.

        ``dates`` may be a DataFrame with the date column, which is only queried for existing partitions that received
        no rows. All other partitions are unchanged. ``df`` must not read from this table; see ``rewrite``.
        """
        column = self.date_column
        aligned_df = self._arranged(df, rebalance)
        expected_dates = self.partitions() if isinstance(dates, DataFrame) else dates
        missing_dates = write_and_find_missing_dates(
            aligned_df,
            column,
            expected_dates,
            lambda observed_df: self._overwrite(observed_df, "DYNAMIC"),
        )
        if isinstance(dates, DataFrame):
            missing_dates = find_dates_with_rows(dates, column, missing_dates)
        if missing_dates:
            for day in set(missing_dates).intersection(self.partitions()):
                self._overwrite(
                    aligned_df.drop(column).limit(0),
                    "STATIC",
                    self._partition(day.isoformat()),
                )
            self._add_partitions(day.isoformat() for day in missing_dates)

    def rewrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite partitions with a DataFrame derived from those same partitions."""
        if self.read().isEmpty():
            self.replace_partitions(df, rebalance=rebalance)
        else:
            self._commit(self._stage(df, rebalance), _STAGED_MARKER)

    def rewrite_files(self, df: DataFrame) -> None:
        """Like ``rewrite``, but without a shuffle: each task writes one file per table partition it contains."""
        staging_dir = self._stage(df, rebalance=False)
        staging_dir.set_marker(_KEEPS_FILES)
        self._commit(staging_dir, _STAGED_MARKER)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        If none of those partitions exist yet, the updates are written as is.
        """
        with ScratchSpace(self.spark) as scratch:
            updates_df = scratch.keep(updates_df)
            if affected_dates := find_dates_with_rows(
                updates_df, self.date_column, self.partitions()
            ):
                self.rewrite(
                    merge_fn(
                        self.read().filter(
                            is_in_dates(self.date_column, affected_dates)
                        ),
                        updates_df,
                    )
                )
            else:
                self.replace_partitions(updates_df)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df``, replacing all rows that match on ``keys``, which must include the partition column."""

        def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return join_lookup(
                existing_df, new_df.select(*keys), keys, "left_anti"
            ).unionByName(new_df)

        self.merge(updates_df, apply_updates)

    @property
    def _sql_name(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))

    @property
    def _staging_folder(self) -> str:
        return self._folder_in_database("_staging/")

    def _folder_in_database(self, prefix: str = "") -> str:
        database, _, table_name = self.name.rpartition(".")
        catalog = self.spark.catalog
        root = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
        return f"{unquote(root)}/{prefix}{table_name.lower()}"

    def _create(self, file_format: str, options: Mapping[str, str]) -> None:
        folder = Folder(self.spark, self._folder_in_database())
        has_files = folder.exists()
        folder.create()
        clauses = [f"USING {file_format}", f"LOCATION {_sql_literal(folder.uri)}"]
        if file_format == "parquet":
            options = {"compression": HIGH_COMPRESSION_CODEC, **options}
        if options:
            pairs = (
                f"{_sql_literal(key)} = {_sql_literal(value)}"
                for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if self.layout.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.layout.partition_by))})"
            )
        schema = self.layout.schema
        if has_files and file_format == "parquet":
            schema = self._with_stored_columns(schema, folder)
        columns_ddl = _format_columns_ddl(schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({columns_ddl}) {' '.join(clauses)}"
        )
        if has_files and self.layout.partition_by:
            self.spark.catalog.recoverPartitions(self._sql_name)

    def _with_stored_columns(self, schema: StructType, folder: Folder) -> StructType:
        """Return the schema of the existing files, keeping their types and appending new columns from ``schema``."""
        if self.spark.read.schema(schema).parquet(folder.uri).isEmpty():
            return schema
        existing_schema = self.spark.read.parquet(folder.uri, mergeSchema=True).schema
        existing_names = {name.lower() for name in existing_schema.names}
        return StructType(
            [
                *existing_schema,
                *(
                    field
                    for field in schema
                    if field.name.lower() not in existing_names
                ),
            ]
        )

    def _stage(self, df: DataFrame, rebalance: bool) -> UniqueFolder:
        staging_dir = UniqueFolder(self.spark, self._staging_folder)
        self._arranged(df, rebalance).write.parquet(
            staging_dir.uri, compression=HIGH_COMPRESSION_CODEC
        )
        return staging_dir

    def _commit(self, staging_dir: UniqueFolder, operation: str) -> None:
        staging_dir.set_marker(operation)
        self._publish(staging_dir, operation)
        staging_dir.remove()

    def _finish_writes(self) -> None:
        for staging_dir in Folder(self.spark, self._staging_folder).children():
            for operation in (_ADDS_FILES, _STAGED_MARKER, _REPLACES_TABLE):
                if staging_dir.has_marker(operation) and not staging_dir.has_marker(
                    _PUBLISHED
                ):
                    log.warning(
                        "Finishing an interrupted write to %s from %s",
                        self.name,
                        staging_dir.uri,
                    )
                    self._publish(staging_dir, operation)

    def _publish(self, staging_dir: Folder, operation: str) -> None:
        if operation == _ADDS_FILES:
            self._move_in(staging_dir)
        elif staging_dir.has_marker(_KEEPS_FILES):
            Table(
                clone_session(self.spark, _WHOLE_FILE_READ_SETTINGS),
                self.name,
                self.layout,
            )._copy_in(staging_dir, operation)
            self.refresh()
        else:
            self._copy_in(staging_dir, operation)
        staging_dir.set_marker(_PUBLISHED)

    def _copy_in(self, staging_dir: Folder, operation: str) -> None:
        if operation == _REPLACES_TABLE:
            self._overwrite(self._staged_rows(staging_dir), "STATIC")
        else:
            self.replace_partitions(self._staged_rows(staging_dir), rebalance=False)

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self._arranged(self.spark.read.parquet(staging_dir.uri), rebalance=False)

    def _move_in(self, staging_dir: Folder) -> None:
        location = self.location
        partitions = [child for child in staging_dir.children() if "=" in child.name]
        self._add_partitions(
            partition.name.partition("=")[2] for partition in partitions
        )
        for partition in partitions:
            partition.move_files_to(Folder(self.spark, f"{location}/{partition.name}"))
        self.spark.catalog.refreshTable(self._sql_name)

    def _partition(self, value: str) -> str:
        return f"PARTITION ({quoted(self.date_column)} = {_sql_literal(value)})"

    def _add_partitions(self, values: Iterable[str]) -> None:
        if partition_specs := " ".join(map(self._partition, values)):
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {partition_specs}"
            )

    def _arranged(self, df: DataFrame, rebalance: bool) -> DataFrame:
        aligned_df = df.select(*map(quoted, self.columns))
        partition_by = self.layout.partition_by
        return (
            rebalance_partitions(aligned_df, *partition_by)
            if rebalance and partition_by
            else aligned_df
        )

    def _overwrite(self, df: DataFrame, mode: str, partition_spec: str = "") -> None:
        # Set the overwrite mode per statement: ``insertInto`` would ignore it as a writer option, and the
        # session config is shared with other jobs.
        target = f"{self._sql_name} WITH ('partitionOverwriteMode' = '{mode}') {partition_spec}"
        _allow_unsorted_writes(self.spark)
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df)


def _allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output file writers so tasks do not have to sort their rows by partition first.

    Spark falls back to sorting the remaining rows once a task hits the writer limit. An existing limit is preserved.
    The setting is never reset, since another thread's write that was planned without a sort would then fail.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


def _format_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_sql_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )


def _sql_identifier(name: str) -> str:
    # Column names may come from the data, so prevent Spark from substituting config values for ${...}.
    return f"IDENTIFIER({_sql_literal(quoted(name))})" if "${" in name else quoted(name)


def _sql_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
