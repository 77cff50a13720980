"""Parse and validate the CSV records in release archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    ifnull,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    transform,
    try_validate_utf8,
    when,
)

from gridtally.functions import csv_text
from gridtally.operators.joins import join_lookup
from gridtally.operators.shapes import rebalance_unbuffered
from gridtally.schemas import MEASURES, EXCLUDED_COLUMNS
from gridtally.sources.zips import BLOCK_BYTES, Fault, inflate

KNOWN_COLUMNS = ("id", *MEASURES, *EXCLUDED_COLUMNS)

# Columns populated by loading and history tracking, which archives therefore must not contain.
RESERVED_COLUMNS = (
    "row_id",
    "change_from",
    "partitioned",
    "loaded_at",
    "actual",
    "source_url",
    "_separator",
    "change_to",
    "valid_from",
    "valid_to",
)

# Columns that identify a record's position within its archive.
RECORD_POSITION_COLUMNS = ("member_no", "block_no", "record_no")


def decode_blocks(inflated: DataFrame, separator: str = ",") -> DataFrame:
    """Rebalance the decompressed blocks, decode `text` and parse `header` into column names."""
    text, header = col("text"), col("header")
    decoded = {
        name: try_validate_utf8(col(name).cast("string")) for name in ("text", "header")
    }
    fields = csv_text.split_fields(header, separator)
    column_names = transform(
        fields, lambda name: ifnull(csv_text.field_value(name), lit(""))
    )
    fault = least(
        "fault",
        _fault_if(text.isNull(), Fault.ENCODING),
        _fault_if((header == "") | csv_text.has_unclosed_quote(header), Fault.HEADER),
        _fault_if(csv_text.has_unclosed_quote(text), Fault.FIELDS),
    )
    blocks = rebalance_unbuffered(inflated, ["url", "member_no", "block_no"])
    return blocks.withColumns(decoded).withColumns(
        {"header": column_names, "fault": fault}
    )


def split_blocks(blocks: DataFrame, separator: str = ",") -> DataFrame:
    """Explode each block into one row per line, with its raw (still quoted) `fields`.

    Header lines and blocks without text also produce a row, with `is_record` set to false.
    """
    lines = posexplode_outer(csv_text.split_records(col("text"))).alias(
        "record_no", "line"
    )
    is_record = col("line").isNotNull() & (
        (col("block_no") > 0) | (col("record_no") > 0)
    )
    fields = csv_text.split_fields(col("line"), separator)
    has_wrong_field_count = col("is_record") & (size("fields") != size("header"))
    return (
        blocks.select("*", lines)
        .withColumns({"is_record": is_record, "fields": fields})
        .withColumn(
            "fault", least("fault", _fault_if(has_wrong_field_count, Fault.FIELDS))
        )
        .drop("text", "line")
    )


def read_records(
    archives: DataFrame,
    string_columns: Sequence[str] = ("id",),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Decompress and parse comma-separated archives with known columns. See `parse_blocks`."""
    return parse_blocks(inflate(archives, block_bytes), string_columns)


def parse_blocks(
    inflated: DataFrame,
    string_columns: Sequence[str] = ("id",),
    *,
    separator: str = ",",
    accept_new_columns: bool = False,
) -> DataFrame:
    """Parse each line into `string_columns`, the remaining measures as numbers, and any `fault`.

    Every data member is read by position using the first member's header, and missing columns are
    null. `header` is populated only on an archive's first row. With `accept_new_columns`, unknown
    columns with valid names are allowed, and archives that contain them also get `raw_fields`, a
    map from column name to raw (still quoted) field.
    """
    header = col("header")
    selected_columns = [*string_columns, *MEASURES]
    unknown_columns = array_except(header, lit(list(KNOWN_COLUMNS)))
    rejected_columns = (
        F.filter(unknown_columns, _is_invalid_column_name)
        if accept_new_columns
        else unknown_columns
    )
    has_invalid_header = (size(rejected_columns) > 0) | (
        size(array_distinct(header)) < size(header)
    )
    blocks = decode_blocks(inflated, separator).withColumns(
        {
            "fault": least("fault", _fault_if(has_invalid_header, Fault.HEADER)),
            "has_unknown": size(unknown_columns) > 0,
            **{
                f"at_{name}": array_position(header, name).cast("int") - 1
                for name in selected_columns
            },
        }
    )
    fields = {name: get("fields", col(f"at_{name}")) for name in selected_columns}
    is_valid = col("is_record") & col("fault").isNull()
    has_invalid_number = is_valid & ~csv_text.are_numeric_fields(
        *(fields[name] for name in MEASURES)
    )
    raw_fields = when(is_valid & col("has_unknown"), map_from_arrays(header, "fields"))
    numeric_columns = [name for name in MEASURES if name not in string_columns]
    return split_blocks(blocks, separator).select(
        "url",
        *RECORD_POSITION_COLUMNS,
        "is_record",
        coalesce("fault", _fault_if(has_invalid_number, Fault.NUMBER)).alias("fault"),
        when(greatest(*RECORD_POSITION_COLUMNS) == 0, header).alias("header"),
        *(csv_text.field_value(fields[name]).alias(name) for name in string_columns),
        *(
            when(is_valid, csv_text.parse_numeric_field(fields[name])).alias(name)
            for name in numeric_columns
        ),
        *([raw_fields.alias("raw_fields")] if accept_new_columns else []),
    )


def archive_verdicts(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each archive's validation result in `verdict`: 'ok' or its highest-priority fault.

    `records` holds the record count for valid archives and is null otherwise.
    """
    fault = F.min("fault")
    fault_name = get(lit([member.name.lower() for member in Fault]), fault - 1)
    return records.groupBy("url", *extra_keys).agg(
        coalesce(fault_name, lit("ok")).alias("verdict"),
        when(fault.isNull(), count_if("is_record")).alias("records"),
    )


def select_archive_records(
    records: DataFrame, archives: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the data records of the given `archives`, joined with the columns of `archives`."""
    data_records = records.filter("is_record").drop("is_record", "fault", "header")
    return join_lookup(
        data_records, archives, ["url", *extra_keys], spread_by=RECORD_POSITION_COLUMNS
    )


def _fault_if(condition: Column, fault: Fault) -> Column:
    return when(condition, int(fault))


def _is_invalid_column_name(name: Column) -> Column:
    return ~name.rlike(r"\A[a-z][a-z0-9_]*\z") | name.isin(*RESERVED_COLUMNS)
