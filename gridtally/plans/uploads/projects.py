"""What the saved states of the case files say about each project."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct

from gridtally.functions.projects import (
    TAG_KEYWORDS,
    extract_state_key,
    normalize_funding_call,
    is_new_funding_scheme,
    mentions_technology,
)
from gridtally.operators.components import label_members
from gridtally.operators.joins import join_lookup
from gridtally.operators.keyed import first_per_key
from gridtally.operators.ordered import with_previous_value
from gridtally.operators.shapes import unpivot_columns
from gridtally.schemas import SNAPSHOT_TEXT_COLUMNS
from gridtally.sources.scratch import pin

TRACKED_FIELDS = ("status", "technology", "call", "antragsteller")
LINKING_FIELDS = ("eakte", "rs_antragsteller")


def latest_snapshots(snapshots: DataFrame, *aggregates: Column) -> DataFrame:
    """Each project's snapshot with the highest `fid`, with further `aggregates` over all of them.

    A null `fid` ranks highest, and the texts break ties, so row order never matters. This is a
    plain aggregation: it folds a hot project before the shuffle and also runs on a stream.
    """
    rank = struct(
        col("fid").isNull().alias("unnumbered"), "fid", *SNAPSHOT_TEXT_COLUMNS
    )
    grouped = snapshots.dropna(subset="fod_id").groupBy("fod_id")
    latest = grouped.agg(F.max(rank).alias("latest"), *aggregates)
    return latest.select("*", "latest.*").drop("latest", "unnumbered")


def find_field_changes(
    snapshots: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """One row per snapshot and field that differs from the project's snapshot before."""
    key = ["fod_id", "fid"]
    distinct = first_per_key(
        snapshots.dropna(subset=key), key, [desc(c) for c in SNAPSHOT_TEXT_COLUMNS]
    )
    paired = with_previous_value(
        distinct.select(*key, *fields), ["fod_id"], ["fid"], struct("fid", *fields)
    )

    def both_values(field: str) -> dict[str, Column]:
        before = col("previous")
        return {
            "prev_fid": before["fid"],
            "old_value": before[field],
            "new_value": col(field),
        }

    compared = unpivot_columns(
        paired.dropna(subset="previous"), key, "field", fields, both_values
    )
    return compared.filter(~col("old_value").eqNullSafe(col("new_value")))


def compute_technology_mix(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Count projects per state and funding call by the technology of their latest snapshot."""
    technology = col("technology")
    newer = is_new_funding_scheme(col("fod_id"))
    counted = {
        "projects": lit(True),
        **{tag: mentions_technology(technology, tag) for tag in TAG_KEYWORDS},
        "assumed_ftth": technology.isNull() & newer,
        "assumed_ftth_b": technology.isNull() & ~newer,
    }
    prefix = extract_state_key(col("rs_antragsteller"))
    call = normalize_funding_call(col("call"))
    per_prefix = (
        latest_snapshots(snapshots)
        .groupBy(prefix.alias("prefix"), call.alias("call"))
        .agg(*(count_if(condition).alias(name) for name, condition in counted.items()))
    )
    return (
        per_prefix.join(
            states.select("kennung"), col("prefix") == col("kennung"), "left"
        )
        .groupBy("kennung", "call")
        .agg(*(F.sum(name).alias(name) for name in counted))
    )


def group_project_families(
    snapshots: DataFrame, fields: Sequence[str] = LINKING_FIELDS
) -> DataFrame:
    """Group projects that share a value of one of `fields`, directly or through other projects.

    Each project is tied to the smallest project with the same value, so a value that many share
    gives one edge per project and never all pairs.
    """
    cases = pin(snapshots.dropna(subset="fod_id").select("fod_id", *fields).distinct())
    uses = cases.unpivot("fod_id", list(fields), "field", "value").filter(
        col("value") != ""
    )
    shared = (
        uses.groupBy("field", "value")
        .agg(F.min("fod_id").alias("b"), F.max("fod_id").alias("largest"))
        .filter(col("b") < col("largest"))
    )
    edges = join_lookup(uses, shared, ["field", "value"]).select(
        col("fod_id").alias("a"), "b"
    )
    labelled = label_members(
        cases.select("fod_id").distinct(), edges, "fod_id", "fod_id"
    )
    return labelled.withColumnsRenamed({"smallest": "family_id", "size": "family_size"})
