"""Jobs that hold an estate's keys and links against its data.

Each takes a Spark session and the estate's folder, as the jobs in :mod:`keyscout.plans.jobs` do.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.config import FIELD_ESTATE_DATABASE
from keyscout.operators import key_checks, value_links
from keyscout.operators.load_order import order_loads
from keyscout.plans import jobs
from keyscout.plans.store import TableStore, stage_table
from keyscout.schemas import COLUMN_ID, PK_ID

log = logging.getLogger("keyscout")

#: Tables that have files but are missing from the estate's metadata; their own schema is their catalog.
UNLISTED_TABLES = [(FIELD_ESTATE_DATABASE, "mart", "wide_fact")]
ORPHANS_TABLE = "orphan_values"
REPEATS_TABLE = "repeated_keys"


def _tables(spark: SparkSession, data_dir: str) -> value_links.Tables:
    e = jobs.estate(spark, data_dir)
    return jobs.readable_tables(e) | jobs.open_all(e.source, UNLISTED_TABLES)


def _declared_keys(spark: SparkSession, data_dir: str) -> dict[tuple[str, str, str], tuple[str, ...]]:
    """Each table's declared key, its members in order (metadata on the Spark driver)."""
    keys = jobs.catalog_primary_keys(spark, data_dir).distinct().orderBy("key_ordinal").collect()
    found: dict[tuple[str, str, str], tuple[str, ...]] = {}
    for *table, column, _ in keys:
        found[tuple(table)] = (*found.get(tuple(table), ()), column)
    return found


def _id_columns(df: DataFrame, kind: str | None = None) -> list[str]:
    return [name for name, dtype in df.dtypes if name.lower().endswith("id") and kind in (None, dtype)]


def _links_by_value(spark: SparkSession, data_dir: str, tables: value_links.Tables) -> DataFrame:
    declared = _declared_keys(spark, data_dir)
    columns = [(*table, column) for table, df in tables.items() for column in _id_columns(df, "bigint")]
    keys = [(*table, *declared[table]) for table in tables if len(declared.get(table, ())) == 1]
    return value_links.find_links_by_value(spark, tables, columns, keys)


def find_links_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number columns of all tables whose values are nearly all contained in a single-column key."""
    return _links_by_value(spark, data_dir, _tables(spark, data_dir)).select(
        "table_name", "column_name", "table_name_pk", "column_name_pk", "distinct_values", "matched_values", "coverage", "name_match")


def order_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step in which each table can be loaded, by the links that values and names both show."""
    tables = _tables(spark, data_dir)
    names = spark.createDataFrame([(table,) for _, _, table in tables], "table_name string")
    return order_loads(names, _links_by_value(spark, data_dir, tables).filter("name_match"))


def verify_links_into(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Row counts of every link between readable tables; the values without a key go to ``store``."""
    tables = jobs.readable_tables(jobs.estate(spark, data_dir))
    edges = jobs.discover_lookups_cross_schema(spark, data_dir).filter("column_name_pk IS NOT NULL").select(*COLUMN_ID, *PK_ID).distinct()
    pairs = [(tuple(edge[:4]), tuple(edge[4:])) for edge in edges.collect()]
    pairs = sorted((a, b) for a, b in pairs if a != b and a[:3] in tables and b[:3] in tables)
    columns = sorted({c for pair in pairs for c in pair})
    links = [(columns.index(a), columns.index(b)) for a, b in pairs]
    values = stage_table(store, value_links.column_values(spark, tables, columns), "column_values")
    orphans = stage_table(store, value_links.orphan_values(values, links), "orphans")
    named = spark.createDataFrame([(i, *a, *b) for i, (a, b) in enumerate(pairs)], ", ".join(["link_no int", *(f"{c} string" for c in [*COLUMN_ID, *PK_ID])]))
    store.write(ORPHANS_TABLE, orphans.join(named, "link_no").select(
        *COLUMN_ID, *PK_ID, F.coalesce(F.col("number").cast("string"), "text").alias("orphan_value"), "value_rows"))
    return value_links.link_counts(values, orphans, columns, links)


def verify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every link that column names suggest, with its orphans stored."""
    return verify_links_into(spark, data_dir, jobs.new_store(spark, "links"))


def check_keys_into(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Whether declared keys hold, and which other id columns identify a table's rows.

    The repeated values of declared keys go to ``store``, with their row counts.
    """
    declared, rows, repeats = _declared_keys(spark, data_dir), [], []
    for table, df in _tables(spark, data_dir).items():
        own = [declared[table]] if table in declared else []
        others = [key for c in _id_columns(df) if (key := (c,)) not in own]
        for key, (total, null, repeated) in key_checks.key_counts(df, own + others).items():
            holds = not null and not repeated
            if key in own or (holds and total):
                rows.append((table[2], ",".join(key), key in own, total, null, repeated, holds))
            if key in own and repeated:
                log.warning("key %s of table %s repeats in %d rows", ",".join(key), ".".join(table), repeated)
                repeats.append(key_checks.repeated_members(df, key).select(
                    F.lit(table[2]).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "members", "n_rows"))
    found = spark.createDataFrame([], "table_name string, key_columns string, members array<string>, n_rows bigint")
    for part in repeats:
        found = found.union(part)
    store.write(REPEATS_TABLE, found)
    return spark.createDataFrame(rows, "table_name string, key_columns string, is_declared boolean, total_rows bigint, "
                                       "null_rows bigint, repeated_rows bigint, holds boolean")


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys with their faults, and undeclared single columns that are keys in fact."""
    return check_keys_into(spark, data_dir, jobs.new_store(spark, "keys"))


def find_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of id columns that identify each table's rows."""
    rows = [(table, ",".join(key), len(key)) for (_, _, table), df in _tables(spark, data_dir).items()
            for key in key_checks.minimal_keys(df, _id_columns(df))]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count bigint")
