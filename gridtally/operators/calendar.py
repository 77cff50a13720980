"""The ordering of a table's releases, used by all cross-release comparisons."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from gridtally.functions.quoting import quote_sql_string
from gridtally.functions.releases import release_end_date, release_start
from gridtally.operators.bounded import collect_bounded, create_local_df
from gridtally.operators.joins import join_lookup
from gridtally.schemas import DELIVERY_KEY, RELEASE, STATE
from gridtally.sources.scratch import pin

# The number of possible yyyyMM values, so a calendar is always small enough to broadcast.
MAX_RELEASES = 120_000

# A (state, release) pair identifying one state's rows in one release.
Delivery = tuple[int, str]


@dataclass(frozen=True)
class ReleaseCalendar:
    """Release codes in lexicographic order. Quarters with no deliveries are omitted."""

    spark: SparkSession
    releases: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> ReleaseCalendar:
        """Build a calendar from the distinct releases in `df`."""
        release_rows = collect_bounded(
            df.select(RELEASE).distinct(), MAX_RELEASES, "releases"
        )
        return cls(df.sparkSession, tuple(sorted(row[0] for row in release_rows)))

    @cached_property
    def previous(self) -> dict[str, str | None]:
        """Mapping from each release to the previous release."""
        return dict(zip(self.releases, (None, *self.releases)))

    @cached_property
    def following(self) -> dict[str, str | None]:
        """Mapping from each release to the next release."""
        return dict(zip(self.releases, (*self.releases[1:], None)))

    @cached_property
    def frame(self) -> DataFrame:
        """One row per release, with pos (1-based), prev_release, next_release, valid_from and valid_to."""
        rows = [
            (release, pos, self.previous[release], self.following[release])
            for pos, release in enumerate(self.releases, 1)
        ]
        schema = f"{RELEASE} string, pos int, prev_release string, next_release string"
        validity_cols = {
            "valid_from": release_start(col(RELEASE)),
            "valid_to": release_end_date(col(RELEASE), col("next_release")),
        }
        return create_local_df(self.spark, rows, schema).withColumns(validity_cols)

    def codes(self) -> Column:
        """Return all release codes as an array column."""
        return array(*map(lit, self.releases)).cast("array<string>")

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `columns` from `frame` to `df`, using a broadcast join to avoid a shuffle."""
        return df.join(broadcast(self.frame.select(RELEASE, *columns)), RELEASE)

    def for_each_release(self, df: DataFrame) -> DataFrame:
        """Repeat each row once per release, so that missing deliveries can be reported."""
        return df.withColumn(RELEASE, explode(self.codes()))


def filter_to_deliveries(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter `df` to the deliveries in `reference_df`. Other releases are pruned from the scan."""
    deliveries_df = pin(reference_df.select(*DELIVERY_KEY).distinct())
    pruned_df = df.filter(
        col(RELEASE).isin(*ReleaseCalendar.of(deliveries_df).releases)
    )
    return join_lookup(pruned_df, deliveries_df, DELIVERY_KEY, "left_semi")


def is_in_deliveries(deliveries: Iterable[Delivery]) -> Column:
    """Build a predicate that matches `deliveries` and lets Spark prune all other partitions."""
    states_by_release = defaultdict(list)
    for state, release in sorted(deliveries):
        states_by_release[release].append(f"{state:d}")
    releases_by_states = defaultdict(list)
    for release, states in states_by_release.items():
        releases_by_states[tuple(states)].append(quote_sql_string(release))
    predicates = (
        f"{RELEASE} IN ({', '.join(releases)}) AND {STATE} IN ({', '.join(states)})"
        for states, releases in releases_by_states.items()
    )
    return expr(" OR ".join(predicates) or "false")
