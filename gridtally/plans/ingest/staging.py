"""Raw staging tables that hold archive data as delivered, one table per state and release."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    regexp_replace,
    sha2,
    substring,
    when,
)

from gridtally.functions.releases import stage_table_name
from gridtally.operators.shapes import repartition_by_range, concat_sorted_distinct
from gridtally.schemas import EXCLUDED_COLUMNS
from gridtally.sources.archives import (
    KNOWN_COLUMNS,
    RECORD_POSITION_COLUMNS,
    archive_verdicts,
    read_records,
    select_archive_records,
)
from gridtally.sources.scratch import pin, staging_area
from gridtally.sources.tables import Database


@dataclass(frozen=True)
class StagedReleases:
    """Source and column metadata of the staging `tables`, and all their `rows` as one scan."""

    tables: DataFrame
    rows: DataFrame

    def summary(self) -> DataFrame:
        """Return each table's sources, columns and row counts.

        The result is materialized, so it stays valid after the tables are dropped.
        """
        counts = self.rows.groupBy("catalog_name").agg(
            count("*").alias("row_count"),
            count_if(col("id").isNull()).alias("null_ids"),
        )
        return pin(self.tables.join(counts, "catalog_name", "left").fillna(0))


@contextmanager
def staged_releases(
    archives: DataFrame, database: Database, prefix: str = "stage"
) -> Iterator[StagedReleases]:
    """Load valid archives into staging tables in `database`, and drop the tables on exit.

    Tables left by an earlier run are replaced. Every row includes its `source_url`, and the
    `<prefix>_sources` table, which is kept after exit, lists each table's archives. All tables are
    populated by a single partitioned write.
    """
    spark = database.spark
    table_name = stage_table_name(col("url"), prefix)
    with staging_area(spark) as staging, ExitStack() as cleanup:
        release_archives = archives.filter(table_name.isNotNull())
        records = staging.write(
            read_records(release_archives, ("id", *EXCLUDED_COLUMNS))
        )
        valid_archives = archive_verdicts(records).filter(col("verdict") == "ok")
        sources_table = database.table(f"{prefix}_sources")
        sources_table.replace(
            valid_archives.select(
                "url", table_name.alias("stage_table"), catalog_name(table_name)
            )
        )
        sources = sources_table.read()

        folder = f"{staging.folder}/tables"
        valid_records = select_archive_records(records, sources.drop("stage_table"))
        sort_columns = ["catalog_name", "url", *RECORD_POSITION_COLUMNS]
        rows = repartition_by_range(
            valid_records, sort_columns, records.count()
        ).select(*KNOWN_COLUMNS, col("url").alias("source_url"), "catalog_name")
        rows.write.partitionBy("catalog_name").parquet(folder)

        tables = pin(_describe_tables(sources, records))
        for table_info in tables.toLocalIterator():
            table_columns = {*table_info.column_names.split(","), "source_url"}
            schema_ddl = ", ".join(
                f"{c} {dtype}" for c, dtype in rows.dtypes if c in table_columns
            )
            table = database.table(table_info.catalog_name)
            table.drop()
            table.create(schema_ddl, f"{folder}/catalog_name={table_info.catalog_name}")
            cleanup.callback(table.drop)
            table.stamp(
                f"From {table_info.source_url} and {table_info.archives - 1} more in {sources_table.name}"
            )
        yield StagedReleases(tables, spark.read.schema(rows.schema).parquet(folder))


def _describe_tables(sources: DataFrame, records: DataFrame) -> DataFrame:
    header_columns = records.select("url", explode("header").alias("column_name")).join(
        sources, "url"
    )
    return header_columns.groupBy("stage_table", "catalog_name").agg(
        count_distinct("url").alias("archives"),
        concat_sorted_distinct("column_name", ",").alias("column_names"),
        F.min("url").alias("source_url"),
    )


def catalog_name(name: Column) -> Column:
    """Return `name` if the catalog accepts it, else a sanitized name with a unique hash suffix."""
    sanitized = substring(regexp_replace(name, "[^a-z0-9_]", "_"), 1, 100)
    unique_name = concat_ws("_", sanitized, substring(sha2(name, 256), 1, 16))
    return when(sanitized == name, name).otherwise(unique_name).alias("catalog_name")
