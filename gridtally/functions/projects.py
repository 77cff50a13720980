"""Column expressions for identifying and classifying funded projects."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, substring, when

# Funding phase, keyed by the second character of a plan version.
PHASES = {
    "0": "1 Antragstellung",
    "1": "2 Planung",
    "2": "3 Zwischennachweis",
    "3": "4 Verwendungsnachweis",
}

# Keywords that match each technology tag.
TAG_KEYWORDS = {
    "vdsl": ("vdsl", "vectoring"),
    "fttc": ("fttc",),
    "ftth": ("ftth",),
    "fttb": ("fttb",),
}

# Projects with this id or higher belong to the new funding scheme.
NEW_SCHEME_MIN_PROJECT_ID = 1_000_000

# Queue sentinel values for an unknown funding call, a plan deleted from the source, and null.
UNKNOWN_CALL = "0.unbekannt"
UNKNOWN_UPLOAD = "unbekannt"
NULL_TOKEN = "None"


def project_number(text: Column) -> Column:
    """Parse a project id from a string, returning null if it is not an integer."""
    return when(text.rlike(r"\A *[+-]?[0-9]{1,18} *\z"), text.try_cast("bigint"))


def version_phase(version: Column) -> Column:
    """Map a plan version to its funding phase. Single-character versions are applications."""
    phase = when(length(version) == 1, PHASES["0"])
    for phase_code, phase_name in PHASES.items():
        phase = phase.when(substring(version, 2, 1) == phase_code, phase_name)
    return phase


def mentions_technology(technology: Column, tag: str) -> Column:
    """Return whether free text contains a keyword for `tag`, ignoring case; null for null input."""
    return reduce(
        or_, (lower(technology).contains(keyword) for keyword in TAG_KEYWORDS[tag])
    )


def is_new_funding_scheme(project_id: Column) -> Column:
    """Return whether a project id belongs to the new funding scheme."""
    return project_id >= NEW_SCHEME_MIN_PROJECT_ID


def derive_technology_tag(technology: Column, tag: str, project_id: Column) -> Column:
    """Return the uppercase tag if the technology text mentions it.

    For the `ftth` tag, a null technology defaults to fibre: FTTH (to the home) in the new funding
    scheme and FTTH/B (to the home or building) in the old one.
    """
    label = when(mentions_technology(technology, tag), tag.upper())
    if tag != "ftth":
        return label
    is_new_scheme = is_new_funding_scheme(project_id)
    return label.when(
        technology.isNull(), when(is_new_scheme, "FTTH").when(~is_new_scheme, "FTTH/B")
    )


def normalize_funding_call(funding_call: Column) -> Column:
    """Replace null and the string "NULL" with `UNKNOWN_CALL`."""
    return when(funding_call != "NULL", funding_call).otherwise(UNKNOWN_CALL)


def null_token_to_null(text: Column) -> Column:
    """Convert the queue's `NULL_TOKEN` sentinel to null."""
    return when(text != NULL_TOKEN, text)


def extract_state_key(regional_key: Column) -> Column:
    """Extract the state key prefix from a 12-digit regional key, or null if it is malformed."""
    state_key = substring(regional_key, 1, 2).try_cast("bigint")
    return when(regional_key.rlike(r"\A[0-9]{12}\z"), state_key)
