"""Identifier and literal quoting for Spark SQL statements that cannot be parameterized."""

from __future__ import annotations

import re


def sql_name(name: str) -> str:
    """Quote an identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Quote a string literal, also escaping dollar signs so Spark does not expand `${...}`."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
