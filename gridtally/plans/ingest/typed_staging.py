"""Staging tables with column types inferred from the archive data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from gridtally.functions.releases import stage_table_name
from gridtally.operators.bounded import create_local_df
from gridtally.operators.joins import join_lookup
from gridtally.operators.shapes import unpivot_columns
from gridtally.plans.ingest import column_types
from gridtally.plans.ingest.staging import catalog_name
from gridtally.sources.archives import (
    KNOWN_COLUMNS,
    read_records,
    select_archive_records,
)
from gridtally.sources.scratch import list_paths, pin, staging_area
from gridtally.sources.tables import Database

_COLUMN_KEY = ["catalog_name", "column_name"]
_VALUES_DDL = "catalog_name string, column_name string, value string, number double"


@dataclass(frozen=True)
class TypedTables:
    """The `columns` of all staging tables, and their rows as one scan per distinct schema."""

    columns: DataFrame
    scans: list[DataFrame]

    def profile(self) -> DataFrame:
        """Return counts and the sum of the stored values for each table and column.

        The result is materialized, so it stays valid after the tables are dropped.
        """
        empty_df = create_local_df(self.columns.sparkSession, [], _VALUES_DDL)
        grouped = reduce(
            DataFrame.union, map(_unpivot_values, self.scans), empty_df
        ).groupBy(*_COLUMN_KEY)
        counts = {
            "row_count": F.count("*"),
            "filled": F.count("value"),
            "distinct_values": count_distinct("value"),
        }
        count_exprs = (count.alias(name) for name, count in counts.items())
        stats = grouped.agg(*count_exprs, F.sum("number").alias("total"))
        profile = self.columns.join(stats, _COLUMN_KEY, "left").fillna(0, list(counts))
        return pin(
            profile.select("stage_table", "column_name", "sql_type", *counts, "total")
        )


@contextmanager
def typed_tables(
    archives: DataFrame, database: Database, prefix: str = "stage"
) -> Iterator[TypedTables]:
    """Load valid archives into typed staging tables in `database`, and drop the tables on exit.

    Types are inferred from each archive's first data member. Archives with a type mismatch are
    recorded in `<prefix>_misfits` and the rest in `<prefix>_sources`; both tables are kept after
    exit. Staging tables left by an earlier run are replaced. Tables with the same schema are
    populated by a single write.
    """
    spark = database.spark
    table_name = stage_table_name(col("url"), prefix)
    with staging_area(spark) as staging, ExitStack() as cleanup:
        records = staging.write(
            read_records(archives.filter(table_name.isNotNull()), KNOWN_COLUMNS)
        )
        column_stats = _profile_columns(records)
        archive_columns = pin(
            column_stats.select(
                "*", table_name.alias("stage_table"), catalog_name(table_name)
            )
        )
        sql_type = column_types.resolve_common_type(collect_set("suggested")).alias(
            "sql_type"
        )
        columns = pin(
            archive_columns.groupBy("stage_table", *_COLUMN_KEY).agg(sql_type)
        )

        is_compatible = column_types.is_type_compatible(
            col("sql_type"), col("kinds"), col("longest")
        )
        mismatches = join_lookup(
            archive_columns, columns.drop("stage_table"), _COLUMN_KEY
        ).filter(~is_compatible)
        mismatches = pin(
            mismatches.select("url", "stage_table", "column_name", "sql_type")
        )
        database.table(f"{prefix}_misfits").append_missing(
            mismatches, mismatches.columns
        )
        sources_table = database.table(f"{prefix}_sources")
        sources = archive_columns.select(
            "url", "stage_table", "catalog_name"
        ).distinct()
        sources_table.replace(sources.join(mismatches, "url", "left_anti"))

        raw_df, folder = (
            select_archive_records(records, sources_table.read()),
            f"{staging.folder}/texts",
        )
        raw_df.hint("rebalance", "catalog_name").write.partitionBy(
            "catalog_name"
        ).parquet(folder)
        raw_df, scans = spark.read.schema(raw_df.schema).parquet(folder), []
        for index, (schema, table_names) in enumerate(
            _group_tables_by_schema(columns).items()
        ):
            rows = raw_df.filter(col("catalog_name").isin(table_names))
            rows = rows.select(
                *(_cast_column(*field) for field in schema), "catalog_name"
            )
            folder = f"{staging.folder}/layout-{index}"
            rows.write.partitionBy("catalog_name").parquet(folder)
            if list_paths(spark, f"{folder}/catalog_name=*"):
                scans.append(spark.read.schema(rows.schema).parquet(folder))
            for table in map(database.table, table_names):
                table.drop()
                table.create(rows.schema[:-1], f"{folder}/catalog_name={table.name}")
                cleanup.callback(table.drop)
                table.stamp(f"From the archives listed in {sources_table.name}")
        yield TypedTables(columns, scans)


def _profile_columns(records: DataFrame) -> DataFrame:
    """Profile each column present in a valid archive.

    Returns the inferred type (`suggested`), a bitmask of the value kinds seen (`kinds`) and the
    maximum value length (`longest`).
    """

    def build_column_stats(name: str) -> Column:
        kind_bit = col(f"kind_of_{name}")
        first_member_kinds = bit_or(when(col("member_no") == 0, kind_bit))
        return struct(
            lit(name).alias("column_name"),
            when(
                first_member_kinds.isNotNull(),
                column_types.infer_sql_type(first_member_kinds),
            ).alias("suggested"),
            bit_or(kind_bit).alias("kinds"),
            F.max(when(col("is_record"), length(name))).alias("longest"),
            bool_or(array_contains("header", name)).alias("delivered"),
        )

    kind_bits = {
        name: column_types.value_kind_bit(coalesce(name, lit("")))
        for name in KNOWN_COLUMNS
    }
    kind_columns = {
        f"kind_of_{n}": when(col("is_record"), bit) for n, bit in kind_bits.items()
    }
    per_archive = records.withColumns(kind_columns).groupBy("url")
    stats_array = array(*map(build_column_stats, KNOWN_COLUMNS)).alias("facts")
    valid_archives = per_archive.agg(stats_array, F.min("fault").alias("fault")).filter(
        col("fault").isNull()
    )
    return valid_archives.select("url", inline("facts")).filter("delivered")


def _group_tables_by_schema(columns: DataFrame) -> dict[tuple, list[str]]:
    schema = sort_array(collect_list(struct("column_name", "sql_type")))
    tables_by_schema = defaultdict(list)
    for table_name, fields in (
        columns.groupBy("catalog_name").agg(schema).toLocalIterator()
    ):
        tables_by_schema[tuple(fields)].append(table_name)
    return tables_by_schema


def _cast_column(name: str, sql_type: str) -> Column:
    dtype = column_types.SPARK_TYPES[sql_type]
    return (
        col(name)
        if dtype == "string"
        else nullif(name, lit("")).cast(dtype).alias(name)
    )


def _unpivot_values(rows: DataFrame) -> DataFrame:
    dtypes = dict(rows.drop("catalog_name").dtypes)

    def build_value_columns(name: str) -> dict[str, Column]:
        # Adding zero normalizes -0.0 to 0.0.
        value = col(name) + 0.0 if dtypes[name] == "double" else col(name)
        numeric_value = lit(None) if dtypes[name] == "string" else value
        return {"value": value.cast("string"), "number": numeric_value.cast("double")}

    return unpivot_columns(
        rows, ["catalog_name"], "column_name", dtypes, build_value_columns
    )
