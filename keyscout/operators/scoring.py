"""Per-key statistics, the lookup score and the lookup classes.

Per-key values reach the edges through one grouped aggregate and one join on the PK id; there
is no window or UDF. Inputs are edge tables (metadata-sized), and every projection is one
``selectExpr`` of built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.config import DiscoveryConfig, Scoring
from keyscout.functions import scoring as fx
from keyscout.functions.text import project, sql_identifier as q
from keyscout.schemas import (
    CLASSIFIED_EDGE_COLUMNS,
    COLUMN_ID,
    EDGE_COLUMNS,
    METRIC_COLUMNS,
    METRICS,
    PK_ID,
    SCORED_EDGE_COLUMNS,
)


def key_reference_stats(edges: DataFrame) -> DataFrame:
    """Per PK id over matched edges: largest row and distinct counts, the number of distinct
    linked column ids (the PK itself included) and the mean coverage ratio, uncapped.

    A ratio whose divisor is 0 or NULL, or whose dividend is NULL, is skipped by the mean.
    """
    return (
        edges.filter("column_name_pk IS NOT NULL")
        .groupBy(*PK_ID)
        .agg(
            F.expr("max(total_rows_pk) AS total_rows_pk"),
            F.expr("max(distinct_values_pk) AS distinct_values_pk"),
            F.expr(f"CAST(count(DISTINCT {', '.join(COLUMN_ID)}) AS BIGINT) AS pk_num_fk_columns"),
            F.expr("avg(try_divide(CAST(distinct_values AS DOUBLE), nullif(distinct_values_pk, 0))) AS pk_avg_fk_ratio"),
        )
    )


def size_class(stats: DataFrame, rows_col: str = "rows", scoring: Scoring = Scoring()) -> DataFrame:
    """Adds the size class and the size component of the score."""
    rows = q(rows_col)
    return stats.withColumns({
        "pk_size_class": fx.expr(fx.size_class(rows, scoring)),
        "s_size": fx.expr(fx.size_component(rows, scoring)),
    })


def name_score(stats: DataFrame, table_col: str, column_col: str, config: DiscoveryConfig) -> DataFrame:
    """Adds ``pk_name_score``: 1 when the table or column name looks like a code list."""
    return stats.withColumn("pk_name_score", fx.expr(
        fx.name_score(q(table_col), q(column_col), config.table_name_pattern, config.column_name_pattern)))


def lookup_score(stats: DataFrame, rows: str = "rows", links: str = "links", name: str = "name",
                 ratio: str = "ratio", scoring: Scoring = Scoring()) -> DataFrame:
    """Adds the four score components and their weighted sum ``score``."""
    parts = stats.selectExpr(
        "*",
        f"{fx.size_component(q(rows), scoring)} AS s_size",
        f"{fx.refs_component(q(links))} AS s_refs",
        f"{fx.name_component(q(name))} AS s_name",
        f"{fx.ratio_component(q(ratio))} AS s_ratio",
    )
    return parts.selectExpr("*", f"{fx.weighted_score('s_size', 's_refs', 's_name', 's_ratio', scoring)} AS score")


def lookup_scores(edges: DataFrame, config: DiscoveryConfig) -> DataFrame:
    """One row per PK id: link count, coverage ratio, size class, name score and lookup score."""
    s = config.scoring
    name = fx.name_score("table_name_pk", "column_name_pk", config.table_name_pattern, config.column_name_pattern)
    score = fx.weighted_score(
        fx.size_component("total_rows_pk", s),
        fx.refs_component("pk_num_fk_columns"),
        fx.name_component("pk_name_score"),
        fx.ratio_component("pk_avg_fk_ratio"),
        s,
    )
    stats = key_reference_stats(edges).selectExpr(
        *PK_ID, "total_rows_pk", "pk_num_fk_columns", f"{fx.size_class('total_rows_pk', s)} AS pk_size_class",
        f"{name} AS pk_name_score", "pk_avg_fk_ratio",
    )
    return stats.selectExpr(*PK_ID, "pk_num_fk_columns", "pk_size_class", "pk_name_score", "pk_avg_fk_ratio",
                            f"{score} AS pk_lookup_score")


def with_metric_columns(edges: DataFrame) -> DataFrame:
    """Edges with the five metric columns present (NULL where absent)."""
    present = set(edges.columns)
    missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in METRICS.fields if f.name not in present]
    return edges.selectExpr("*", *missing) if missing else edges


def attach_scores(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Writes each key's five metrics onto every edge of that key; other edges keep their values.

    A left join on the PK id: no edge is added, dropped or repeated (scores hold one row per id).
    """
    base = with_metric_columns(edges).selectExpr(*[f"{c} AS _e_{c}" for c in SCORED_EDGE_COLUMNS])
    new = scores.selectExpr(*[f"{c} AS _k_{c}" for c in PK_ID], "true AS _matched",
                            *[f"{c} AS _new_{c}" for c in METRIC_COLUMNS])
    cond = F.expr(" AND ".join(f"_e_{c} = _k_{c}" for c in PK_ID))
    return base.join(new, cond, "left").selectExpr(
        *[f"_e_{c} AS {c}" for c in EDGE_COLUMNS],
        *[f"CASE WHEN _matched THEN _new_{c} ELSE _e_{c} END AS {c}" for c in METRIC_COLUMNS],
    )


def classify_lookups(scored: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Adds ``is_lookup_flag`` and ``lookup_class``; neither is ever NULL."""
    ok = fx.eligible("is_pk_pk", "pk_num_fk_columns", "pk_size_class")
    kept = [q(c) for c in scored.columns if c not in ("is_lookup_flag", "lookup_class")]
    return scored.selectExpr(
        *kept,
        f"{fx.lookup_flag(ok, 'pk_lookup_score', scoring)} AS is_lookup_flag",
        f"{fx.lookup_class(ok, 'pk_lookup_score', scoring)} AS lookup_class",
    )


def score_edges(edges: DataFrame, config: DiscoveryConfig) -> DataFrame:
    """Edges with the five metrics of their PK (NULL on unmatched rows)."""
    return attach_scores(project(edges, EDGE_COLUMNS), lookup_scores(edges, config))


def classify_edges(scored: DataFrame, config: DiscoveryConfig) -> DataFrame:
    return project(classify_lookups(scored, config.scoring), CLASSIFIED_EDGE_COLUMNS)
