"""Expressions of the lookup score and classes, as Spark SQL text.

Each function takes column names (or SQL expressions) and returns SQL text, so that a whole
projection is sent to the JVM as one ``selectExpr`` and analyzed once. ``expr`` wraps any of them
as a Column. All arithmetic is in doubles (SQL literals with the ``D`` suffix; a bare ``0.4`` would
be a decimal) and the weighted sum is added left to right, so that scores landing exactly on a
threshold (0.5, 0.6) compare the same way every time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyscout.config import Scoring
from keyscout.functions.text import sql_string


def expr(sql: str) -> Column:
    return F.expr(sql)


def _d(value: float) -> str:
    return f"{float(value)!r}D"


def size_class(rows: str, s: Scoring) -> str:
    """UNKNOWN for NULL rows, SMALL, MEDIUM or LARGE by the row count."""
    return (f"CASE WHEN {rows} IS NULL THEN 'UNKNOWN' WHEN {rows} < {s.small_rows} THEN 'SMALL' "
            f"WHEN {rows} < {s.medium_rows} THEN 'MEDIUM' ELSE 'LARGE' END")


def size_component(rows: str, s: Scoring) -> str:
    """1 for small keys, 0.6 under the size-component bound, else 0; NULL rows give 0."""
    return (f"CASE WHEN {rows} IS NULL THEN 0.0D WHEN {rows} < {s.small_rows} THEN 1.0D "
            f"WHEN {rows} < {s.size_component_rows} THEN {_d(s.mid_size_component)} ELSE 0.0D END")


def refs_component(links: str) -> str:
    """min(1, log10(1 + links)); reaches 1 at nine linked columns."""
    return f"least(1.0D, log10(1.0D + CAST({links} AS DOUBLE)))"


def name_component(name_score: str) -> str:
    return f"CAST({name_score} AS DOUBLE)"


def ratio_component(ratio: str) -> str:
    """The mean coverage ratio capped at 1, with NULL as 0."""
    return f"least(1.0D, coalesce({ratio}, 0.0D))"


def weighted_score(s_size: str, s_refs: str, s_name: str, s_ratio: str, s: Scoring) -> str:
    return (f"{_d(s.weight_size)} * ({s_size}) + {_d(s.weight_refs)} * ({s_refs}) + "
            f"{_d(s.weight_name)} * ({s_name}) + {_d(s.weight_ratio)} * ({s_ratio})")


def name_score(table_name: str, column_name: str, table_pattern: str, column_pattern: str) -> str:
    """1 when the table or the column name looks like a code list, else 0."""
    return (f"CAST(CASE WHEN coalesce({table_name} RLIKE {sql_string(table_pattern)}, false) "
            f"OR coalesce({column_name} RLIKE {sql_string(column_pattern)}, false) THEN 1 ELSE 0 END AS BIGINT)")


def eligible(is_pk_pk: str, num_fk_columns: str, size_cls: str) -> str:
    """A primary key with at least one link and a SMALL or MEDIUM size; any NULL fails."""
    return f"coalesce({is_pk_pk} = 1 AND {num_fk_columns} >= 1 AND {size_cls} IN ('SMALL', 'MEDIUM'), false)"


def lookup_flag(is_eligible: str, score: str, s: Scoring) -> str:
    return f"coalesce(({is_eligible}) AND {score} >= {_d(s.flag_threshold)}, false)"


def lookup_class(is_eligible: str, score: str, s: Scoring) -> str:
    return (f"CASE WHEN ({is_eligible}) AND {score} >= {_d(s.strong_threshold)} THEN 'STRONG' "
            f"WHEN ({is_eligible}) AND {score} >= {_d(s.candidate_threshold)} THEN 'CANDIDATE' ELSE 'OTHER' END")
