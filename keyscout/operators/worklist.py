"""From the extraction registry to the list of tables to profile.

The registry is typed by hand, so every step is defensive: exact type filters, JSON read for
scalars only, incomplete references dropped, outer white space stripped, databases allow-listed
and repeats removed. Each step is a plain DataFrame transformation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.config import DiscoveryConfig
from keyscout.functions.text import json_scalar_sql, sql_identifier, sql_string, strip_outer_whitespace_sql
from keyscout.schemas import TABLE_ID


def filter_registry(registry: DataFrame, source_type: str, table_type: str, enabled_only: bool = False) -> DataFrame:
    """Rows of one source type and table type (exact, NULL fails); optionally enabled ones only."""
    cond = f"source_type = {sql_string(source_type)} AND table_type = {sql_string(table_type)}"
    if enabled_only:
        cond += " AND enabled <=> true"
    return registry.filter(cond)


def extract_table_refs(registry: DataFrame, json_col: str = "source_config",
                       keys: tuple[str, str, str] = ("database_name", "schema_name", "table_name")) -> DataFrame:
    """The table id read from each row's JSON configuration, scalars only; one row per input row.

    Each document is parsed once into a variant, then the three values are read from it.
    """
    doc = sql_identifier(json_col)
    parsed = registry.selectExpr(doc, f"try_parse_json({doc}) AS _doc")
    return parsed.selectExpr(
        doc, *[f"{json_scalar_sql(json_col, key, '_doc')} AS {name}" for key, name in zip(keys, TABLE_ID)])


def drop_incomplete_refs(refs: DataFrame, cols: list[str] = TABLE_ID) -> DataFrame:
    """Drop references with a NULL part; empty and blank strings stay."""
    return refs.filter(" AND ".join(f"{sql_identifier(c)} IS NOT NULL" for c in cols)).selectExpr(
        *[sql_identifier(c) for c in cols])


def normalize_refs(refs: DataFrame, cols: list[str] = TABLE_ID) -> DataFrame:
    """Strip outer white space of any kind from each part; inner white space and case stay."""
    return refs.selectExpr(*[f"{strip_outer_whitespace_sql(sql_identifier(c))} AS {sql_identifier(c)}" for c in cols])


def allow_databases(refs: DataFrame, allowed: tuple[str, ...] | list[str]) -> DataFrame:
    """References to allow-listed databases only, compared exactly."""
    if not allowed:
        return refs.filter("false")
    return refs.filter(f"database_name IN ({', '.join(sql_string(d) for d in allowed)})")


def dedupe_refs(refs: DataFrame, cols: list[str] = TABLE_ID, ignore_case: bool = True) -> DataFrame:
    """One row per reference; with ``ignore_case``, spellings that differ only in case collapse
    into one row holding, per column, the smallest spelling in binary order."""
    if not ignore_case:
        return refs.select(*cols).distinct()
    lowered = [F.lower(F.col(c)).alias(f"_lc_{c}") for c in cols]
    return (
        refs.select(*cols, *lowered)
        .groupBy(*[f"_lc_{c}" for c in cols])
        .agg(*[F.min(c).alias(c) for c in cols])
        .select(*cols)
    )


def extract_worklist(registry: DataFrame, config: DiscoveryConfig) -> DataFrame:
    """The cleaned, distinct list of tables to profile."""
    rows = filter_registry(registry, config.source_type, config.table_type, config.enabled_only)
    refs = normalize_refs(drop_incomplete_refs(extract_table_refs(rows, keys=config.ref_keys)))
    return allow_databases(refs, config.allowed_databases).distinct()


def explained_refs(registry: DataFrame, config: DiscoveryConfig) -> DataFrame:
    """Registry rows with the table id that each names, cleaned, and ``refused``: why the work list
    leaves the row out, or NULL if it is on it."""
    doc = sql_identifier("source_config")
    names = [f"{strip_outer_whitespace_sql('(' + json_scalar_sql('source_config', key, '_doc') + ')')} AS {name}" for key, name in zip(config.ref_keys, TABLE_ID)]
    rows = registry.selectExpr("*", f"try_parse_json({doc}) AS _doc").selectExpr(*map(sql_identifier, registry.columns), *names)
    allowed = ", ".join(sql_string(d) for d in config.allowed_databases) or "NULL"
    return rows.selectExpr("*", f"""CASE
        WHEN NOT (source_type <=> {sql_string(config.source_type)} AND table_type <=> {sql_string(config.table_type)}) THEN 'OTHER_JOB'
        WHEN {' OR '.join(f'{name} IS NULL' for name in TABLE_ID)} THEN 'INCOMPLETE'
        WHEN NOT coalesce(database_name IN ({allowed}), false) THEN 'DATABASE_NOT_ALLOWED' END AS refused""")
