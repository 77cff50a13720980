"""Extract download links from fetched pages and match them to states."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    explode_outer,
    flatten,
    lit,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
)

from gridtally.functions.markup import extract_raw_attribute, extract_start_tags
from gridtally.functions.releases import extract_release_from_link, stage_table_name
from gridtally.functions.urls import (
    decode_entities_batch,
    decode_entities,
    resolve_links_batch,
)
from gridtally.operators.joins import join_lookup
from gridtally.operators.ordered import with_previous_value
from gridtally.sources.scratch import pin
from gridtally.sources.web import HTTP_OK, HttpFetcher, Fetcher


class LayoutChangedError(RuntimeError):
    """Raised when the portal responds without the expected download links."""


@dataclass(frozen=True)
class LinkPattern:
    """Selector for link tags.

    `css_class` must equal the tag's full class list, in order. None disables the class filter.
    """

    tag: str = "a"
    css_class: str | None = "downloadLink Publication FTzip"
    attribute: str = "href"


def extract_hrefs(html: Column, pattern: LinkPattern = LinkPattern()) -> Column:
    """Extract a page's link targets in document order, entity-decoded but otherwise unchanged.

    Spark scans the markup, so only the attribute values of candidate links leave the JVM.
    """
    decode_udf = arrow_udf(lambda tags: _decode_hrefs(tags, pattern), "array<string>")
    return decode_udf(_extract_candidate_links(html, pattern))


def extract_links(
    html: Column, base_url: Column, pattern: LinkPattern = LinkPattern()
) -> Column:
    """Like `extract_hrefs`, but return (href, link) pairs with links resolved against `base_url`."""

    @arrow_udf("array<struct<href string, link string>>")
    def resolve(base_urls: pa.Array, tags: pa.Array) -> pa.Array:
        hrefs = _decode_hrefs(tags, pattern)
        links = resolve_links_batch(
            base_urls.take(hrefs.value_parent_indices()), hrefs.values
        )
        pairs = pa.StructArray.from_arrays([hrefs.values, links], ["href", "link"])
        return pa.ListArray.from_arrays(hrefs.offsets, pairs)

    return resolve(base_url, _extract_candidate_links(html, pattern))


def download_links(pattern: LinkPattern = LinkPattern()) -> Column:
    """Apply `extract_links` to a fetched page's `html` and `url`. Error pages yield no links."""
    return extract_links(
        when(col("status") == HTTP_OK, col("html")), col("url"), pattern
    )


def parse_fetches(
    pages_df: DataFrame, pattern: LinkPattern = LinkPattern()
) -> DataFrame:
    """Return each fetch with its link count (`links`), distinct links (`offered`) and `verdict`."""
    extracted_links = col("found")
    verdict = (
        when(~col("status").eqNullSafe(HTTP_OK), "unreachable")
        .when(size(extracted_links) == 0, "layout_changed")
        .otherwise("ok")
    )
    return pages_df.withColumn("found", download_links(pattern)).select(
        "fetch_id",
        "url",
        "fetched_at",
        size(extracted_links).cast("bigint").alias("links"),
        array_distinct(array_compact(extracted_links["link"])).alias("offered"),
        verdict.alias("verdict"),
    )


def check_layout(fetches_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add `last_ok_at` to each fetch: the last time its page listed any links.

    With `strict`, raise `LayoutChangedError` if a layout change is detected.
    """
    verdicts_df = pin(fetches_df.drop("offered"))
    if strict and (
        changed_fetch := verdicts_df.filter(col("verdict") == "layout_changed").first()
    ):
        raise LayoutChangedError(
            f"no download link on {changed_fetch.url} at {changed_fetch.fetched_at}"
        )
    ok_at = when(~col("failed"), col("fetched_at"))
    flagged_df = verdicts_df.withColumn("failed", col("verdict") != "ok")
    with_previous_df = with_previous_value(
        flagged_df, ["url"], ["fetched_at", "failed", "fetch_id"], ok_at
    )
    last_ok_at = coalesce(ok_at, "previous").alias("last_ok_at")
    return with_previous_df.select("fetch_id", "url", "links", "verdict", last_ok_at)


def find_link_changes(fetches_df: DataFrame) -> DataFrame:
    """Return the links added to or removed from each page since its previous non-empty fetch."""
    non_empty_df = pin(fetches_df).filter(size("offered") > 0)
    snapshot = struct("fetch_id", "offered")
    with_previous_df = with_previous_value(
        non_empty_df, ["url"], ["fetched_at", "fetch_id"], snapshot
    )
    current = col("offered")
    previous = col("previous.offered")
    events = create_map(
        lit("added"),
        array_except(current, previous),
        lit("removed"),
        array_except(previous, current),
    )
    return with_previous_df.select(
        "*", explode(events).alias("event", "changed")
    ).select(
        "fetch_id",
        explode("changed").alias("link"),
        "url",
        "fetched_at",
        col("previous.fetch_id").alias("prev_fetch_id"),
        "event",
    )


def explode_links(fetches_df: DataFrame) -> DataFrame:
    """Return one row per fetch and distinct `link`."""
    # A plain explode would make Spark filter on the array first, which parses every page twice.
    return fetches_df.withColumn("link", explode_outer("offered")).dropna(subset="link")


def fetch_with_archives(
    urls_df: DataFrame,
    fetcher: HttpFetcher,
    fetched_at: datetime,
    archive_fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch the pages in `urls_df` and then the archives they link to, requesting each URL once.

    Returns `url`, `status`, `error` and the response body: `html` for pages and `content` for
    archives, or `path` if `fetcher` has a landing folder. If given, `archive_fetcher` is used for
    the archives instead.
    """
    pages_df = fetcher.pages(urls_df, fetched_at)
    links_df = explode_links(parse_fetches(pages_df)).select(col("link").alias("url"))
    archives_df = pin(
        (archive_fetcher or fetcher)(links_df.subtract(pages_df.select("url"))).drop(
            "charset"
        )
    )
    return pages_df.select("url", "status", "html", "error").unionByName(
        archives_df, True
    )


def join_states(
    df: DataFrame, name: Column, checkpoint_df: DataFrame, how: str
) -> DataFrame:
    """Add `kennung` and `last_upload` for every state whose file name suffix occurs in `name`.

    The suffix includes the data format, which prevents false matches when one state's name is a
    prefix of another's. To allow an equi-join, each row is exploded into candidate join keys: the
    substrings of `name` with the length and last character of some suffix. A left join keeps one
    row per candidate key.
    """
    states_df = pin(
        checkpoint_df.selectExpr(
            "kennung", "last_upload", "bundesland || data_format ending"
        )
    )
    suffix_aggs = collect_set(F.length("ending")), collect_set(right("ending", lit(1)))
    lengths, last_characters = states_df.agg(*suffix_aggs).first()
    positions = sequence(lit(0), F.length(name))
    end_positions = F.filter(
        positions,
        lambda pos: (pos == 0) | name.substr(pos, lit(1)).isin(last_characters),
    )

    def substrings_ending_at(end: Column) -> Column:
        return array(
            *(name.substr(end - length + 1, lit(length)) for length in lengths or [0])
        )

    join_key = explode_outer(
        array_distinct(flatten(transform(end_positions, substrings_ending_at)))
    )
    return join_lookup(
        df.withColumn("ending", join_key), states_df, ["ending"], how
    ).drop("ending")


def match_links(
    fetches_df: DataFrame, checkpoint_df: DataFrame, prefix: str = "stage"
) -> DataFrame:
    """Return each distinct link with its matching states, release and staging table name.

    A link `is_new` for a state unless it contains the last loaded release. Older releases therefore
    also count as new, which is how late-arriving deliveries get loaded.
    """
    link, state = col("link"), col("state")
    is_loaded = coalesce(link.contains(state["last_upload"]), lit(False))
    links_df = explode_links(fetches_df).select("link").distinct()
    matched_state = when(col("kennung").isNotNull(), struct("kennung", "last_upload"))
    by_link = join_states(links_df, link, checkpoint_df, "left").groupBy("link")
    link_states_df = by_link.agg(collect_list(matched_state).alias("states"))
    return link_states_df.withColumn("state", explode_outer("states")).select(
        "link",
        "state.kennung",
        when(state.isNotNull(), ~is_loaded).alias("is_new"),
        extract_release_from_link(link).alias("release"),
        stage_table_name(link, prefix).alias("stage_table"),
    )


def add_delivery_columns(archives_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add state and release columns, returning one row per archive and state in its `url`."""
    matched_df = join_states(archives_df, col("url"), states_df, "inner")
    state = col("kennung")
    release = extract_release_from_link(col("url"))
    return matched_df.select(
        *archives_df.columns, state.alias("partitioned"), release.alias("change_from")
    )


def _extract_candidate_links(html: Column, pattern: LinkPattern) -> Column:
    """Extract the undecoded `css_class` and `href` of each tag that could match the pattern."""

    def extract_attributes(tag: Column) -> Column:
        css_class = (
            lit("")
            if pattern.css_class is None
            else extract_raw_attribute(tag, "class")
        )
        href = extract_raw_attribute(tag, pattern.attribute)
        return struct(css_class.alias("css_class"), href.alias("href"))

    tags = extract_start_tags(html, pattern.tag)
    if classes := (pattern.css_class or "").split():
        tags = F.filter(tags, lambda tag: tag.rlike(f"{re.escape(classes[-1])}|&#"))
    return transform(tags, extract_attributes)


def _decode_hrefs(candidates: pa.Array, pattern: LinkPattern) -> pa.ListArray:
    """Return, per page, the decoded hrefs of the candidate links matching the pattern's classes."""
    tags = candidates.flatten()
    page_indices = candidates.value_parent_indices()
    if pattern.css_class is not None:
        raw_classes = tags.field("css_class").fill_null("")
        expected_classes = pattern.css_class.split()
        matching_classes = [
            c
            for c in raw_classes.unique().to_pylist()
            if decode_entities(c).split() == expected_classes
        ]
        mask = pc.is_in(raw_classes, pa.array(matching_classes, raw_classes.type))
        tags = tags.filter(mask)
        page_indices = page_indices.filter(mask)
    offsets = np.searchsorted(page_indices.to_numpy(), np.arange(len(candidates) + 1))
    return pa.ListArray.from_arrays(offsets, decode_entities_batch(tags.field("href")))
