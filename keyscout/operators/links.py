"""Foreign-key to primary-key links inferred from column names.

A profiled column links to every declared primary-key column of the same name in its database
(and, by default, its schema). Values are never compared. The profile is metadata (one row per
key column), so the self-join is small; its output is by definition every (column, same-named
PK) pair, so n same-named PKs give n*n rows, which is the intended result, not a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.functions.text import project, sql_string
from keyscout.schemas import EDGE_COLUMNS, PROFILE_COLUMNS


def split_by_pk(profile: DataFrame, is_pk: int = 1) -> DataFrame:
    """The primary-key rows (``is_pk=1``) or the other rows (``is_pk=0``) of a profile."""
    return profile.filter(f"is_pk = {int(is_pk)}")


def _match_name(col: str, strip: str | None) -> str:
    return f"regexp_replace({col}, {sql_string(strip)}, '')" if strip else col


def infer_links(profile: DataFrame, scope: str = "schema", match_key_strip: str | None = None) -> DataFrame:
    """Left join of every profile row to each PK row of the same name.

    ``scope="schema"`` requires equal database and schema, ``scope="database"`` only an equal
    database; links never cross databases. ``match_key_strip`` is a regex removed from both names
    before they are compared (``^[a-z]_`` lets ``o_custkey`` link to ``c_custkey``). Unmatched
    rows appear once with the eight ``_pk`` columns NULL. Names compare exactly.
    """
    if scope not in ("schema", "database"):
        raise ValueError(f"unknown link scope {scope!r}")
    left = project(profile, PROFILE_COLUMNS)
    right = left.filter("is_pk = 1").selectExpr(*[f"{c} AS {c}_pk" for c in PROFILE_COLUMNS])
    cond = [
        "database_name = database_name_pk",
        f"{_match_name('column_name', match_key_strip)} = {_match_name('column_name_pk', match_key_strip)}",
    ]
    if scope == "schema":
        cond.append("schema_name = schema_name_pk")
    return project(left.join(right, F.expr(" AND ".join(cond)), "left"), EDGE_COLUMNS)


def infer_links_cross_schema(profile: DataFrame, match_key_strip: str | None = None) -> DataFrame:
    """Links within a database across schemas."""
    return infer_links(profile, scope="database", match_key_strip=match_key_strip)
