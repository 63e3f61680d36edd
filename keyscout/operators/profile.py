"""Key profiles: per key column, the table's row count and the column's distinct non-NULL values.

This is the only step that touches business rows, so it is built for volume:

* **One scan per table.** All key columns of a table are counted in one pass, however many there
  are, and only they reach the scan's read schema.
* **Narrow rows.** Each value travels as its column's number and the value itself, so a row is
  equally short for two key columns and for two hundred.
* **Map-side de-duplication.** The partial aggregate removes repeated values inside each task
  before the shuffle, so a hot value (say a third of all rows) costs one row per task, never a
  skewed partition.
* **Exact counts.** Ratios of these counts feed thresholds, so they are never approximated here;
  :func:`approx_profile` is the separate, sketch-based option for very large tables.
* **Failure isolation.** A table that is missing or damaged gets NULL counts and the run goes on.
  Any other failure, such as a lost connection, stops it.

The Spark driver only handles the list of key-column names (metadata, one row per key column), which
it needs in order to build one aggregate per table; business rows never reach Python.
"""

from __future__ import annotations

import logging
import math
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, IntegralType, LongType,
    ShortType, StringType, TimestampType,
)

from keyscout.functions.text import sql_identifier, sql_string
from keyscout.schemas import COLUMN_ID, KEY_CATALOG, PROFILE, PROFILE_COLUMNS, TABLE_ID
from keyscout.sources.failures import table_at_fault
from keyscout.sources.tables import TableSource, open_all

log = logging.getLogger("keyscout")

COUNTS_DDL = (
    "database_name string, schema_name string, table_name string, column_name string, "
    "total_rows bigint, distinct_values bigint"
)
APPROX_DDL = (
    "database_name string, schema_name string, table_name string, column_name string, "
    "total_rows bigint, distinct_estimate double"
)


def _group_by_table(columns: list[tuple[str, str, str, str]]) -> "OrderedDict[tuple, list[str]]":
    tables: OrderedDict[tuple, list[str]] = OrderedDict()
    for db, schema, table, column in columns:
        names = tables.setdefault((db, schema, table), [])
        if column not in names:
            names.append(column)
    return tables


def _chunks(items: list[str], size: int | None) -> list[list[str]]:
    size = size or max(1, len(items))
    return [items[i:i + size] for i in range(0, len(items), size)] or [[]]


def number_and_text(ref: str, dtype: DataType) -> tuple[str, str]:
    """A value as a whole number or else as text; different values of one type stay different."""
    if isinstance(dtype, (BooleanType, IntegralType)):
        return f"CAST({ref} AS BIGINT)", "NULL"
    if isinstance(dtype, DateType):
        return f"CAST(unix_date({ref}) AS BIGINT)", "NULL"
    if isinstance(dtype, TimestampType):
        return f"unix_micros({ref})", "NULL"
    if isinstance(dtype, (FloatType, DoubleType)):
        return "NULL", f"CAST({ref} + 0D AS STRING)"  # makes -0 and 0 one value
    if isinstance(dtype, BinaryType):
        return "NULL", f"hex({ref})"
    return "NULL", f"CAST({ref} AS STRING)"


def _entries(table_id: tuple[str, str, str], columns: list[tuple[str, str, str]], value: str) -> str:
    """SQL that makes one row per ``(column, rows, distinct)`` of a table, the last two being SQL."""
    ids = ", ".join(f"{sql_string(v)} AS {n}" for v, n in zip(table_id, TABLE_ID))
    rows = [f"struct({ids}, {sql_string(c)} AS column_name, {n} AS total_rows, {d} AS {value})" for c, n, d in columns]
    return f"inline(array({', '.join(rows)}))"


def table_counts(df: DataFrame, table_id: tuple[str, str, str], columns: list[str]) -> DataFrame:
    """Exact counts of one table, from one scan: one row per requested column.

    A column that the table lacks has a NULL distinct count. An empty table gives zeros.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    readable = [c for c in columns if c in fields]
    values = [number_and_text(sql_identifier(c), fields[c]) for c in readable] or [("NULL", "NULL")]
    pairs = ", ".join(f"struct({i} AS _c, CAST({n} AS BIGINT) AS _n, CAST({t} AS STRING) AS _t)" for i, (n, t) in enumerate(values))
    found = df.selectExpr(f"inline(array({pairs}))").groupBy("_c", "_n", "_t").agg(F.count(F.lit(1)).alias("_rows"))
    found = found.groupBy("_c").agg(F.sum("_rows").alias("r"), F.expr("count_if(_n IS NOT NULL OR _t IS NOT NULL)").alias("d"))
    # One small map, so that an empty table still gives its rows.
    found = found.agg(F.map_from_entries(F.collect_list(F.struct("_c", F.struct("r", "d")))).alias("_m"))
    place = {c: i for i, c in enumerate(readable)}
    return found.selectExpr(_entries(table_id, [
        (c, "coalesce(_m[0].r, 0L)", f"coalesce(_m[{place[c]}].d, 0L)" if c in place else "CAST(NULL AS BIGINT)")
        for c in columns], "distinct_values"))


def table_estimates(df: DataFrame, table_id: tuple[str, str, str], columns: list[str], rsd: float) -> DataFrame:
    """Like :func:`table_counts`, with sketch estimates of the distinct counts."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    size = _lg_config_k(rsd)

    def estimate(column: str) -> str:
        if column not in fields:
            return "CAST(NULL AS DOUBLE)"
        ref = sql_identifier(column)
        # The union of the sketch with itself is estimated from its buckets alone, which do not
        # depend on the order in which values arrived; a plain sketch would use an order-dependent
        # estimator when it was built in a single task.
        sketch = f"hll_sketch_agg({_sketchable(ref, fields[column])}, {size})"
        found = f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
        if isinstance(fields[column], (StringType, BinaryType)):
            # Sketches skip empty values, which count as one more.
            found += f" + CAST(coalesce(max(octet_length({ref}) = 0), false) AS INT)"
        return f"CAST({found} AS DOUBLE)"

    found = df.selectExpr("count(1) AS _rows", *[f"{estimate(c)} AS _d{i}" for i, c in enumerate(columns)])
    return found.selectExpr(_entries(table_id, [(c, "_rows", f"_d{i}") for i, c in enumerate(columns)], "distinct_estimate"))


def _sketchable(ref: str, dtype) -> str:
    """HLL sketches take integers, strings and bytes; other values are sketched by their exact text."""
    if isinstance(dtype, (LongType, IntegerType, StringType, BinaryType)):
        return ref
    if isinstance(dtype, (ShortType, ByteType)):
        return f"CAST({ref} AS INT)"
    return f"CAST({ref} AS STRING)"


def _lg_config_k(rsd: float) -> int:
    """Smallest sketch size (log2 of its buckets) whose relative standard error is at most ``rsd``
    (about 1.04 / sqrt(2^k)); an error that no sketch reaches is refused."""
    for k in range(4, 22):
        if 1.04 / math.sqrt(2 ** k) <= rsd:
            return k
    raise ValueError(f"sketches reach a relative error of {1.04 / math.sqrt(2 ** 21):.5f} at best, not {rsd}; count exactly instead")


def profile_counts(spark: SparkSession, source: TableSource, columns: list[tuple[str, str, str, str]],
                   max_columns_per_scan: int | None = None, approx_rsd: float | None = None) -> DataFrame:
    """Row count and distinct count of each listed key column of each readable table.

    ``columns`` holds ``(database, schema, table, column)`` ids. Every table is counted by its own
    job, several at once, which returns one small row per key column. A table that is
    missing or damaged gives no rows, while the others complete (callers left-join, which
    turns them into NULL counts). With ``approx_rsd`` the distinct count is instead the estimate of
    a HyperLogLog sketch sized for that relative standard error.

    ``max_columns_per_scan`` limits how many columns' values lie on the shuffle disks at one time,
    at the price of one scan for each group of columns.
    """
    tables = _group_by_table(columns)
    opened = open_all(source, list(tables))
    per_table = []
    for table_id, names in tables.items():
        if table_id in opened:
            groups = _chunks(names, max_columns_per_scan)
            per_table.append([
                table_counts(opened[table_id], table_id, group) if approx_rsd is None
                else table_estimates(opened[table_id], table_id, group, approx_rsd) for group in groups])
    return spark.createDataFrame(_collect_isolated(per_table), COUNTS_DDL if approx_rsd is None else APPROX_DDL)


def _collect_isolated(per_table: list[list[DataFrame]], parallelism: int = 8) -> list[tuple]:
    """Run each table's aggregates as separate jobs.

    A table that is missing or damaged contributes no rows and doesn't stop the others. Any other
    failure does: its NULL counts would replace good ones of an earlier run.
    """
    def run(parts: list[DataFrame]) -> list[tuple]:
        try:
            return [tuple(r) for part in parts for r in part.collect()]
        except (PySparkException, Py4JJavaError) as exc:
            if not table_at_fault(exc):
                raise
            log.warning("table could not be counted, its counts stay NULL: %s", exc)
            return []

    if not per_table:
        return []
    with ThreadPoolExecutor(max_workers=min(parallelism, len(per_table))) as pool:
        return [row for rows in pool.map(run, per_table) for row in rows]


def table_row_counts(spark: SparkSession, source: TableSource, tables: list[tuple[str, str, str]]) -> DataFrame:
    """Rows per readable table, repeats and rows with NULLs included."""
    counts = [[df.agg(F.count(F.lit(1))).select(*[F.lit(v) for v in table_id], "*")]
              for table_id, df in open_all(source, tables).items()]
    return spark.createDataFrame(_collect_isolated(counts), "database_name string, schema_name string, table_name string, total_rows bigint")


def column_distinct_counts(spark: SparkSession, source: TableSource, columns: list[tuple[str, str, str, str]],
                           max_columns_per_scan: int | None = None) -> DataFrame:
    """Exact distinct non-NULL values per key column, one aggregate per table."""
    return profile_counts(spark, source, columns, max_columns_per_scan).select(*COLUMN_ID, "distinct_values")


def attach_counts(key_columns: DataFrame, row_counts: DataFrame, distinct_counts: DataFrame) -> DataFrame:
    """Adds ``total_rows`` by table id and ``distinct_values`` by column id; NULL where missing."""
    rows = row_counts.select(*TABLE_ID, "total_rows")
    distinct = distinct_counts.select(*COLUMN_ID, "distinct_values")
    return (
        key_columns.join(rows, TABLE_ID, "left")
        .join(distinct, COLUMN_ID, "left")
        .select(*COLUMN_ID, "is_pk", "total_rows", "distinct_values")
    )


_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _text_to_long(col: str) -> F.Column:
    c = F.col(col).cast("string")
    return F.when(c.rlike(_INTEGER_TEXT), F.expr(f"try_cast(trim(`{col}`) as bigint)")).cast("bigint")


def conform_profile(raw: DataFrame, load_ts: datetime | None = None,
                    names: dict[str, str] | None = None) -> DataFrame:
    """Raw count results, all text, to the stored 8-column profile.

    Renames the columns, reads the flag and counts as optionally signed integers with optional
    surrounding spaces (anything else gives NULL) and stamps one load time on the whole batch.
    """
    names = names or {
        "database": "database_name",
        "schema": "schema_name",
        "table": "table_name",
        "column": "column_name",
        "pk_flag": "is_pk",
        "row_count": "total_rows",
        "distinct_count": "distinct_values",
    }
    renamed = raw.withColumnsRenamed(names)
    stamp = F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return renamed.select(
        *[F.col(c).cast("string").alias(c) for c in COLUMN_ID],
        *[_text_to_long(c).alias(c) for c in ("is_pk", "total_rows", "distinct_values")],
        stamp.alias("load_ts"),
    )


def run_instant() -> datetime:
    """One UTC instant for a whole run, to the microsecond."""
    return datetime.now(timezone.utc)


def collect_key_columns(key_columns: DataFrame) -> list[tuple]:
    """The key catalog on the Spark driver: metadata only, one small row per key column."""
    return [tuple(r) for r in key_columns.select(*COLUMN_ID, "is_pk").collect()]


def profile_keys(key_columns: DataFrame, source: TableSource, load_ts: datetime,
                 max_columns_per_scan: int | None = None) -> DataFrame:
    """The 8-column profile of every key column: counts from one aggregate per readable table,
    NULL counts for tables that cannot be read, and one load time on every row."""
    spark = key_columns.sparkSession
    rows = collect_key_columns(key_columns)
    keys = spark.createDataFrame(rows, KEY_CATALOG)
    if not rows:
        return spark.createDataFrame([], PROFILE)
    counts = profile_counts(spark, source, [r[:4] for r in rows], max_columns_per_scan)
    stamp = F.lit(load_ts).cast("timestamp").alias("load_ts")
    return keys.join(counts, COLUMN_ID, "left").select(*COLUMN_ID, "is_pk", "total_rows", "distinct_values", stamp)


def approx_profile(key_columns: DataFrame, source: TableSource, rsd: float = 0.01) -> DataFrame:
    """Like :func:`profile_keys`, but distinct counts are HyperLogLog sketch estimates.

    No value is shuffled: each task builds a small sketch per column (about 2^k bytes) and only
    sketches are merged, so the cost is one pass over the key columns whatever their cardinality,
    and hot values cost nothing extra. The default ``rsd`` of 1% gives k=14, so estimates stay well
    within a few percent of the exact count; small cardinalities are counted exactly, and an
    all-NULL column gives exactly 0. Estimates are read from the sketch's buckets, which are the same
    whatever the row order or partitioning.
    """
    spark = key_columns.sparkSession
    rows = collect_key_columns(key_columns)
    keys = spark.createDataFrame(rows, KEY_CATALOG)
    counts = profile_counts(spark, source, [r[:4] for r in rows], approx_rsd=rsd)
    return keys.join(counts, COLUMN_ID, "left").select(*COLUMN_ID, "is_pk", "total_rows", "distinct_estimate")


CHANGE_COLUMNS = ["is_pk", "total_rows", "distinct_values", "load_ts"]


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Key columns whose profile differs between two profiles, for reviewing what a merge rewrote.

    One row per column id that is new (``inserted``), gone (``removed``) or has a different flag
    or count, NULL equal to NULL (``changed``), with the old and new values side by side; columns
    whose flag and counts are unchanged are left out. One full outer join on the column id.
    """
    b = before.selectExpr(*[f"{c} AS _b_{c}" for c in PROFILE_COLUMNS])
    a = after.selectExpr(*[f"{c} AS _a_{c}" for c in PROFILE_COLUMNS])
    joined = b.join(a, F.expr(" AND ".join(f"_b_{c} = _a_{c}" for c in COLUMN_ID)), "full_outer")
    same = " AND ".join(f"_b_{c} <=> _a_{c}" for c in ("is_pk", "total_rows", "distinct_values"))
    change = (f"CASE WHEN _b_column_name IS NULL THEN 'inserted' WHEN _a_column_name IS NULL THEN 'removed' "
              f"WHEN NOT ({same}) THEN 'changed' END")
    return joined.selectExpr(
        *[f"coalesce(_a_{c}, _b_{c}) AS {c}" for c in COLUMN_ID],
        f"{change} AS change",
        *[f"_b_{c} AS old_{c}" for c in CHANGE_COLUMNS],
        *[f"_a_{c} AS new_{c}" for c in CHANGE_COLUMNS],
    ).filter("change IS NOT NULL")
