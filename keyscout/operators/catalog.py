"""The key catalog: which columns of the listed tables are keys, and which are declared PK members.

Catalog relations are metadata, one row per column, so the joins here are small. They are left
to Spark's size-checked join selection (broadcast below ``spark.sql.autoBroadcastJoinThreshold``,
sort-merge above it) rather than forced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.functions.text import loose_name_sql, sql_identifier, sql_string
from keyscout.schemas import COLUMN_ID, TABLE_ID


def select_key_columns(columns: DataFrame, pattern: str = r"(?i)id\z") -> DataFrame:
    """Catalog columns whose name marks them as keys (by default: ends in 'id', any case)."""
    return columns.filter(f"coalesce(column_name RLIKE {sql_string(pattern)}, false)")


def restrict_to_worklist(catalog: DataFrame, worklist: DataFrame) -> DataFrame:
    """Catalog rows of listed tables, matching names without regard to case or trailing spaces.

    A semi-join: each catalog row appears at most once however many entries match it, and it keeps
    the catalog's spelling. Entries with no catalog table drop out silently.
    """
    keys = worklist.selectExpr(*[f"{loose_name_sql(c)} AS _w_{c}" for c in TABLE_ID]).distinct()
    cond = F.expr(" AND ".join(f"{loose_name_sql(c)} = _w_{c}" for c in TABLE_ID))
    return catalog.join(keys, cond, "left_semi")


def flag_primary_keys(columns: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Adds ``is_pk``: 1 when the exact column id is a declared PK member, else 0."""
    pk = primary_keys.selectExpr(*[f"{c} AS _p_{c}" for c in COLUMN_ID]).distinct()
    cond = F.expr(" AND ".join(f"{c} = _p_{c}" for c in COLUMN_ID))
    kept = [sql_identifier(c) for c in columns.columns]
    return columns.join(pk, cond, "left").selectExpr(
        *kept, "CAST(CASE WHEN _p_column_name IS NULL THEN 0 ELSE 1 END AS BIGINT) AS is_pk")


def key_catalog(catalog: DataFrame, worklist: DataFrame, primary_keys: DataFrame,
                key_pattern: str = r"(?i)id\z") -> DataFrame:
    """Every key column of the listed tables with its PK flag, in the catalog's spelling.

    Repeated catalog rows collapse, so each column id appears once (the profile's merge key)."""
    listed = restrict_to_worklist(catalog, worklist).select(*COLUMN_ID).dropDuplicates(COLUMN_ID)
    return flag_primary_keys(select_key_columns(listed, key_pattern), primary_keys)


def union_catalogs(frames: list[DataFrame], order: list[str] = COLUMN_ID) -> DataFrame:
    """Bag union of per-database catalogs, matched by column name, sorted by id."""
    return reduce(lambda a, b: a.unionByName(b), frames).orderBy(*order)


def primary_key_catalog(catalog: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Declared PK members whose column exists in the catalog, with constraint and position,
    sorted by table and position. No name test applies, so members of any name are listed."""
    present = catalog.select(*COLUMN_ID).distinct()
    return (
        primary_keys.join(present, COLUMN_ID, "left_semi")
        .select(*COLUMN_ID, "constraint_name", "key_ordinal")
        .orderBy(*TABLE_ID, "key_ordinal")
    )


def catalog_primary_keys(primary_keys: DataFrame, database: str | None = None) -> DataFrame:
    """Declared PK members, one row per member of a composite key, optionally of one database."""
    out = primary_keys if database is None else primary_keys.filter(F.col("database_name") == database)
    return out.select(*COLUMN_ID, "key_ordinal")
