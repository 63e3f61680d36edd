"""Audits of lookup candidates against the curated mapping table, and the messages they raise.

Both audits left-join candidates to mapping rows and then filter, so they are not anti-joins: a
key with one filled and one NULL mapping row is still reported, and repeated NULL mapping rows
repeat the finding. Candidates and mappings are metadata-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.functions.ordering import number_rows
from keyscout.schemas import COLUMN_ID, MAPPING_ID, PK_ID, PROFILE_COLUMNS

ALERT_PREFIX = "LOOKUP_CANDIDATES_MISSING_DATA: "
REPORT_HEADER = "database_pk | schema_pk | table_pk | pk_name_id | data_to_add_into_pipeline"


def select_candidates(edges: DataFrame, classes: tuple[str, ...] = ("CANDIDATE",), distinct: bool = False) -> DataFrame:
    """PK ids of candidate edges with ``is_pk_pk = 1``; one per edge unless ``distinct``."""
    out = edges.filter(F.col("lookup_class").isin(list(classes)) & (F.col("is_pk_pk") == 1)).select(*PK_ID)
    return out.distinct() if distinct else out


def _mappings(mappings: DataFrame) -> DataFrame:
    return mappings.select(*[F.col(c).alias(f"_m_{c}") for c in MAPPING_ID], F.col("data_to_add_into_pipeline"))


def _join_mappings(candidates: DataFrame, mappings: DataFrame) -> DataFrame:
    m = _mappings(mappings)
    cond = [candidates[p] == m[f"_m_{c}"] for p, c in zip(PK_ID, MAPPING_ID)]
    return candidates.join(m, cond, "left")


def audit_mappings(edges: DataFrame, mappings: DataFrame) -> DataFrame:
    """Candidate edges whose mapping is absent or has a NULL wish list; one row per edge and
    per NULL mapping row. Empty and blank strings count as configured."""
    joined = _join_mappings(select_candidates(edges), mappings)
    return joined.filter(F.col("data_to_add_into_pipeline").isNull()).select(
        *[F.col(p).alias(c) for p, c in zip(PK_ID, COLUMN_ID)], "data_to_add_into_pipeline"
    )


def audit_mappings_strict(edges: DataFrame, mappings: DataFrame) -> DataFrame:
    """Distinct candidate keys whose mapping is absent, NULL or exactly empty, sorted by id."""
    joined = _join_mappings(select_candidates(edges, distinct=True), mappings)
    wish = F.col("data_to_add_into_pipeline")
    return (
        joined.filter(wish.isNull() | (wish == ""))
        .select(*[F.col(p).alias(c) for p, c in zip(PK_ID, MAPPING_ID)], wish)
        .orderBy(*MAPPING_ID)
    )


def alert_summary(findings: DataFrame) -> DataFrame:
    """One row holding the alert message, or no row when there are no findings.

    Entries are the dotted column ids, sorted in binary order, repeats kept, joined with ', '.
    """
    entry = F.concat_ws(".", *[F.col(c) for c in COLUMN_ID])
    agg = findings.select(entry.alias("_e")).agg(
        F.sort_array(F.collect_list("_e")).alias("_entries"), F.count(F.lit(1)).alias("_n")
    )
    body = F.concat_ws(", ", "_entries")
    return agg.filter(F.col("_n") > 0).select(F.concat(F.lit(ALERT_PREFIX), body).alias("message"))


def findings_report(findings: DataFrame, order_by: list[str] = MAPPING_ID) -> DataFrame:
    """The report as numbered lines: the column-header line, then one pipe-separated line per
    finding in the given order. A NULL is written as 'None'. No lines when there are no findings.

    Line numbers come from :func:`number_rows`, a distributed global numbering, so the lines are
    never gathered into one partition.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in MAPPING_ID + ["data_to_add_into_pipeline"]]
    lines = findings.select(*order_by, F.concat_ws(" | ", *values).alias("line"))
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("line")]
    body = number_rows(lines, order, name="line_no", start=2).select("line_no", "line")
    header = body.limit(1).select(F.lit(1).cast("bigint").alias("line_no"), F.lit(REPORT_HEADER).alias("line"))
    return header.unionByName(body).orderBy("line_no")


def unmatched_key_columns(edges: DataFrame) -> DataFrame:
    """Profiled key columns that name no primary key in their scope, with their counts."""
    return edges.filter(F.col("column_name_pk").isNull()).select(*PROFILE_COLUMNS[:7])


_CLASS_RANK = "CASE lookup_class WHEN 'STRONG' THEN 3 WHEN 'CANDIDATE' THEN 2 WHEN 'OTHER' THEN 1 END"


def lookup_summary_by_table(edges: DataFrame) -> DataFrame:
    """One line per profiled table: its size, key and declared-key column counts, how many columns
    of other tables link to its keys, and the best class and flag of its keys (NULL class when the
    table declares no profiled key). Two grouped aggregates joined on the table id."""
    own = edges.groupBy("database_name", "schema_name", "table_name").agg(
        F.expr("max(total_rows) AS total_rows"),
        F.expr("CAST(count(DISTINCT column_name) AS BIGINT) AS key_columns"),
        F.expr("CAST(count(DISTINCT CASE WHEN is_pk = 1 THEN column_name END) AS BIGINT) AS pk_columns"),
    )
    as_key = (
        edges.filter("column_name_pk IS NOT NULL")
        .groupBy("database_name_pk", "schema_name_pk", "table_name_pk")
        .agg(
            F.expr("max(" + _CLASS_RANK + ") AS _rank"),
            F.expr("bool_or(is_lookup_flag) AS is_lookup"),
            F.expr("CAST(count(DISTINCT CASE WHEN NOT (database_name = database_name_pk AND schema_name = "
                   "schema_name_pk AND table_name = table_name_pk) THEN struct(database_name, schema_name, "
                   "table_name, column_name) END) AS BIGINT) AS referencing_columns"),
        )
    )
    cond = F.expr("database_name = database_name_pk AND schema_name = schema_name_pk AND table_name = table_name_pk")
    return own.join(as_key, cond, "left").selectExpr(
        "database_name", "schema_name", "table_name", "total_rows", "key_columns", "pk_columns",
        "coalesce(referencing_columns, CAST(0 AS BIGINT)) AS referencing_columns",
        "CASE _rank WHEN 3 THEN 'STRONG' WHEN 2 THEN 'CANDIDATE' WHEN 1 THEN 'OTHER' END AS lookup_class",
        "coalesce(is_lookup, false) AS is_lookup",
    )
