"""Reusable Column expressions.

All helpers return ``pyspark.sql.Column`` built from built-in functions so
that they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col",
    "blank_to_null",
    "canonical_repo_url",
    "normalize_ecosystem",
    "normalize_package_name",
    "is_stub_name",
    "package_slug",
    "registry_url",
    "ramp",
    "round_half_up",
    "truthy_json",
    "truthy_variant",
    "date_lit",
    "ts_lit",
    "utc_date",
    "parse_utc_timestamp",
    "ordinal",
    "iso_week_label",
    "is_bot",
    "is_maintainer",
]

MAINTAINER_ASSOCIATIONS = ("OWNER", "MEMBER", "COLLABORATOR")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or whitespace-only strings, else the value unchanged."""
    c = as_col(c)
    return F.when(c.rlike(r"\S"), c)


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def ts_lit(d: dt.date | dt.datetime) -> Column:
    """A UTC timestamp literal (midnight for a date)."""
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.to_timestamp(F.lit(d.strftime("%Y-%m-%d %H:%M:%S")))


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp (zone-less text is read as UTC); NULL if unparseable."""
    return F.try_to_timestamp(blank_to_null(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp or ISO text."""
    return F.to_date(as_col(c))


#: What follows the first "github.com": owner and repository (the group), without ".git" endings and further parts.
_REPO_PATH = (
    r"(?s)^(?>.*?github\.com)[/:] *([a-z0-9_.-]+/[a-z0-9_.-]+?)(?<!\.git)(?:\.git)*(?:[/?#].*| *)\z"
)


def canonical_repo_url(c: Column | str) -> Column:
    """Lower-case ``https://github.com/owner/repo`` or NULL for blanks, other hosts and names with other characters.

    One pattern reads the whole text: Spark repeats this expression in the filters it derives, and each nested step
    would be evaluated again for every later one.
    """
    path = F.get(F.regexp_extract_all(F.lower(as_col(c)), F.lit(_REPO_PATH), F.lit(1)), 0)
    return F.concat(F.lit("https://github.com/"), path)


def normalize_ecosystem(c: Column | str) -> Column:
    return F.lower(F.trim(as_col(c)))


def normalize_package_name(name: Column | str, ecosystem: Column | str) -> Column:
    """Trim and lower-case; for PyPI collapse each run of '-', '_', '.' into '-' (PEP 503)."""
    base = F.lower(F.trim(as_col(name)))
    return F.when(
        normalize_ecosystem(ecosystem) == "pypi", F.regexp_replace(base, r"[-_.]+", "-")
    ).otherwise(base)


def is_stub_name(raw_name: Column | str, ecosystem: Column | str) -> Column:
    """Type-stub packages: npm '@types/*'; PyPI 'types-*' or '*-stubs' on the raw name."""
    n = as_col(raw_name)
    eco = as_col(ecosystem)
    return F.coalesce(
        F.when(eco == "npm", n.startswith("@types/"))
        .when(eco == "pypi", n.startswith("types-") | n.endswith("-stubs"))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def package_slug(ecosystem: Column | str, name: Column | str) -> Column:
    """ecosystem-name with one leading '@' removed, '/' as '__' and spaces as '-'."""
    n = F.regexp_replace(as_col(name), r"^@", "")
    n = F.regexp_replace(F.regexp_replace(n, "/", "__"), " ", "-")
    return F.concat(as_col(ecosystem), F.lit("-"), n)


def registry_url(ecosystem: Column | str, name: Column | str) -> Column:
    eco, n = as_col(ecosystem), as_col(name)
    return (
        F.when(eco == "npm", F.concat(F.lit("https://www.npmjs.com/package/"), n))
        .when(eco == "pypi", F.concat(F.lit("https://pypi.org/project/"), n, F.lit("/")))
    )


def ramp(x: Column | str, lo: float, hi: float) -> Column:
    """0 when x is NULL or <= lo, 100 when x >= hi, linear in between."""
    x = as_col(x)
    return (
        F.when(x.isNull() | (x <= F.lit(float(lo))), F.lit(0.0))
        .when(x >= F.lit(float(hi)), F.lit(100.0))
        .otherwise((x - F.lit(float(lo))) / F.lit(float(hi) - float(lo)) * F.lit(100.0))
    )


def round_half_up(c: Column | str, digits: int = 4) -> Column:
    return F.round(as_col(c).cast("double"), digits)


def truthy_json(c: Column | str) -> Column:
    """Truthiness of a JSON value read as text: NULL, false, 0, '' and empties are false."""
    c = as_col(c)
    return F.coalesce(
        ~F.trim(c).isin("", "false", "0", "0.0", "null", "{}", "[]"), F.lit(False)
    )


def truthy_variant(c: Column | str) -> Column:
    """Truthiness of a JSON value that kept its type: any non-empty text is true, even 'false' or '0'."""
    c = as_col(c)
    text = c.cast("string")
    return F.coalesce(F.when(F.schema_of_variant(c) == "STRING", text != "").otherwise(truthy_json(text)), F.lit(False))


def ordinal(c: Column | str, values: Sequence[str]) -> Column:
    """Position of a value in ``values`` (0-based) or NULL when absent."""
    c = as_col(c)
    expr = None
    for i, v in enumerate(values):
        expr = (F.when(c == v, F.lit(i)) if expr is None else expr.when(c == v, F.lit(i)))
    return expr


def iso_week_label(d: Column | str) -> Column:
    """ISO week-year, '-W', two-digit ISO week: 2024-12-30 gives '2025-W01'."""
    d = as_col(d)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def is_bot(user_type: Column | str, login: Column | str) -> Column:
    """Bot account: type 'bot' or a login ending '[bot]', case ignored; NULL-safe (false)."""
    return F.coalesce(F.lower(as_col(user_type)) == "bot", F.lit(False)) | F.coalesce(
        F.lower(as_col(login)).endswith("[bot]"), F.lit(False)
    )


def is_maintainer(association: Column | str) -> Column:
    """OWNER, MEMBER or COLLABORATOR, case ignored; NULL is not a maintainer."""
    return F.coalesce(F.upper(F.trim(as_col(association))).isin(*MAINTAINER_ASSOCIATIONS), F.lit(False))
