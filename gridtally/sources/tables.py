"""Parquet tables in the Spark catalog.

Parquet cannot be updated in place, so overwrites are copy-on-write: the new data for a table or
partition is written to a new folder and its catalog location is then updated. As a result, a job
that fails midway leaves the old data in use, a table can be overwritten from a query on itself,
and no data file is ever deleted. Each table is assumed to have a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gridtally.functions.quoting import sql_name, quote_sql_string
from gridtally.operators.diff import anti_join_by_key, anti_join_balanced
from gridtally.operators.shapes import (
    align_to_schema,
    fits_single_partition,
    bounded_input_splits,
)
from gridtally.sources.scratch import (
    list_paths,
    make_folder,
    list_partition_folders,
    make_scratch_path,
)

# Spark stores an empty partition value under this name and reads it back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_run_comment(job: str, run_at: datetime, source: str | None = None) -> str:
    """Format a table comment recording the job, run time and source of the last write."""
    comment = f"Updated by {job} at {run_at:%Y-%m-%d %H:%M:%S}"
    return f"{comment} from {source}" if source else comment


@dataclass(frozen=True)
class Database:
    """A catalog database that holds the tables of one or more jobs."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Database:
        """Open the database `name`, creating it at `location` if it does not exist."""
        location_clause = f"LOCATION {quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} {location_clause}")
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Create an empty database in scratch storage, for running a job on table copies."""
        return cls.open(
            spark, f"{prefix}_{uuid4().hex[:12]}", make_scratch_path(spark, prefix)
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self.name, name, tuple(partition_by))

    def find(self, include: str, exclude: str | None = None) -> list[Table]:
        """List the tables whose names match the regex `include` but not `exclude`, ignoring case."""
        name_col = col("tableName")
        tables_df = self.spark.sql(f"SHOW TABLES IN {sql_name(self.name)}")
        matching_df = tables_df.filter(
            ~col("isTemporary") & name_col.rlike(f"(?i){include}")
        )
        if exclude:
            matching_df = matching_df.filter(~name_col.rlike(f"(?i){exclude}"))
        return [self.table(row.tableName) for row in matching_df.collect()]

    def scan(self, include: str, exclude: str | None = None) -> DataFrame:
        """Union the tables matched by `find` by column name, adding a `source_table` column."""
        if not (tables := self.find(include, exclude)):
            raise LookupError(f"no table in {self.name} matches {include!r}")
        return scan_tables(tables)


@dataclass(frozen=True)
class Table:
    """A catalog table. Writing to a missing table creates it with the DataFrame's schema."""

    spark: SparkSession
    database: str
    name: str
    partition_by: tuple[str, ...] = ()

    @property
    def identifier(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return f"{sql_name(self.database)}.{sql_name(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, schema: str | StructType, location: str | None = None) -> None:
        """Create the table if it does not exist, either empty or over the files in `location`."""
        if self.exists():
            return
        ddl = schema if isinstance(schema, str) else _schema_to_ddl(schema)
        partition_cols = ", ".join(map(sql_name, self.partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        folder = location or self._new_folder()
        make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({ddl}) USING parquet {partition_clause} "
            f"LOCATION {quote_sql_string(folder)}"
        )

    def widen(self, schema: StructType) -> None:
        """Add the columns of `schema` that the table lacks. They are null in existing rows."""
        self.create(schema)
        existing_cols = set(self.read().columns)
        if new_fields := [field for field in schema if field.name not in existing_cols]:
            self._alter(f"ADD COLUMNS ({_schema_to_ddl(StructType(new_fields))})")

    def drop(self) -> None:
        """Take the table out of the catalog. Its files stay, so a managed table is refused."""
        if (
            self.exists()
            and self.spark.catalog.getTable(self.identifier).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{self.identifier} is a managed table, which no job here creates"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.identifier)
        return self._with_empty_partition_values(self.spark.table(self.identifier))

    def comment(self) -> str | None:
        """Return the table comment."""
        return self.spark.catalog.getTable(self.identifier).description

    def stamp(self, comment: str) -> None:
        """Set the table comment."""
        self.spark.sql(
            f"COMMENT ON TABLE {self.identifier} IS {quote_sql_string(comment)}"
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name and filling missing columns with null."""
        self._aligned(df).hint("rebalance", *self.partition_by).write.insertInto(
            self.identifier
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose `keys` are not in the table, making reruns idempotent."""
        if not self.exists():
            self.append(df)
            return
        existing_df = self.read()
        if fits_single_partition(existing_count := existing_df.count()):
            self.append(anti_join_by_key(df, existing_df, keys))
            return
        row_count = max(existing_count, df.count())
        with bounded_input_splits(self.spark, row_count):
            self.append(anti_join_balanced(df, existing_df, keys, row_count))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`. This is atomic for unpartitioned tables."""
        if self.partition_by:
            self.replace_partitions(df, covering=self.partitions())
            return
        folder = self._new_folder()
        self._aligned(df).write.parquet(folder)
        self._alter(f"SET LOCATION {quote_sql_string(folder)}")

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, which must be unique and non-null."""
        self.create(df.schema)
        unchanged_df = self.read().join(df.select(*keys), list(keys), "left_anti")
        self.replace(unchanged_df.unionByName(df))

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        covering: Iterable[Sequence] = (),
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions present in `df` and return the rows as written.

        Partitions listed in `covering` are dropped if `df` has no rows for them. Unless `df` is
        already `clustered` by partition, it is rebalanced to avoid small files and to split skewed
        partitions across tasks.
        """
        df, folder = self._aligned(df), self._new_folder()
        clustered_df = df if clustered else df.hint("rebalance", *self.partition_by)
        clustered_df.write.partitionBy(*self.partition_by).parquet(folder)

        new_locations = {
            _parse_partition_values(name): quote_sql_string(f"{folder}/{name}")
            for name in list_partition_folders(
                self.spark, folder, len(self.partition_by)
            )
        }
        covered = {tuple(map(str, values)) for values in covering}
        leading_values = {partition[0] for partition in new_locations.keys() | covered}
        existing = {
            partition for value in leading_values for partition in self._listed(value)
        }
        if to_add := sorted(new_locations.keys() - existing):
            self._alter(
                "ADD "
                + " ".join(
                    f"{self._spec(p)} LOCATION {new_locations[p]}" for p in to_add
                )
            )
        for partition in sorted(new_locations.keys() & existing):
            self._alter(
                f"{self._spec(partition)} SET LOCATION {new_locations[partition]}"
            )
        if to_drop := sorted((covered & existing) - new_locations.keys()):
            self._alter("DROP " + ", ".join(map(self._spec, to_drop)))
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        return self._with_empty_partition_values(written_df)

    def partitions(self) -> set[tuple[str, ...]]:
        """Return the values of the existing partitions as strings."""
        return self._listed() if self.exists() else set()

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders, which are safe to delete while no job is writing."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier}"
        ).collect()
        locations = [
            row.data_type for row in metadata_rows if row.col_name == "Location"
        ]
        in_use = set("/".join([*locations, *self.read().inputFiles()]).split("/"))
        folders = list_paths(self.spark, f"{self._versions()}/*")
        return [folder for folder in folders if folder.rpartition("/")[2] not in in_use]

    def _listed(self, *leading_values: str) -> set[tuple[str, ...]]:
        """Return the existing partitions whose values start with `leading_values`."""
        spec = self._spec(leading_values) if leading_values else ""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier} {spec}"
        ).collect()
        return {_parse_partition_values(row.partition) for row in partition_rows}

    def _aligned(self, df: DataFrame) -> DataFrame:
        self.create(df.schema)
        return align_to_schema(df, self.spark.table(self.identifier).schema)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _versions(self) -> str:
        return f"{self.spark.catalog.getDatabase(self.database).locationUri}/{self.name}.versions"

    def _new_folder(self) -> str:
        return f"{self._versions()}/{uuid4().hex}"

    def _spec(self, values: Sequence[str]) -> str:
        pairs = (
            f"{sql_name(column)} = {quote_sql_string(value or _HIVE_DEFAULT_PARTITION)}"
            for column, value in zip(self.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _with_empty_partition_values(self, df: DataFrame) -> DataFrame:
        return df.fillna("", list(self.partition_by)) if self.partition_by else df


def scan_tables(tables: Iterable[Table]) -> DataFrame:
    """Union one or more tables by column name, adding a `source_table` column."""
    dfs = (table.read().withColumn("source_table", lit(table.name)) for table in tables)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _parse_partition_values(partition_path: str) -> tuple[str, ...]:
    values = (unquote(part.partition("=")[2]) for part in partition_path.split("/"))
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(f"{sql_name(f.name)} {f.dataType.simpleString()}" for f in schema)
