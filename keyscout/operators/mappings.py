"""The curated mapping table: links it lacks, outdated facts, and how it compares with what discovery found."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscout.schemas import COLUMN_ID, MAPPING_ID, PK_ID, TABLE_ID

FK_ID = ["database_fk", "schema_fk", "table_fk", "column_fk"]
LOOKUP_CLASSES = ("STRONG", "CANDIDATE")


def missing_mappings(edges: DataFrame, mappings: DataFrame, primary_keys: DataFrame, catalog: DataFrame, created_at: datetime) -> DataFrame:
    """A new mapping row for each link to a likely lookup that ``mappings`` lacks.

    Links compare by all eight names, in any letter case; a mapping with a NULL name covers none. A
    row has what the metadata tells of the key and its table. The columns wanted from it stay NULL,
    for a steward to fill in.
    """
    links = edges.filter(F.col("lookup_class").isin(*LOOKUP_CLASSES)).groupBy(*COLUMN_ID, *PK_ID).agg(F.max("total_rows_pk").alias("row_count"))
    names = dict(zip([*COLUMN_ID, *PK_ID], [*FK_ID, *MAPPING_ID]))
    known = mappings.select(*[F.lower(name).alias(f"known_{name}") for name in names.values()]).distinct()
    links = links.select("row_count", *[F.col(old).alias(new) for old, new in names.items()])
    same = [F.lower(name) == F.col(f"known_{name}") for name in names.values()]
    fresh = links.join(known, same, "left_anti")
    keys = primary_keys.groupBy(*[F.col(old).alias(new) for old, new in zip(COLUMN_ID, MAPPING_ID)]).agg(F.min("constraint_name").alias("pk_name"))
    listed = catalog.groupBy(*[F.col(old).alias(new) for old, new in zip(TABLE_ID, MAPPING_ID)]).agg(
        F.array_sort(F.collect_set(F.struct("ordinal_position", "column_name"))).alias("columns"))
    full = fresh.join(keys, MAPPING_ID, "left").join(listed, MAPPING_ID[:3], "left").withColumns({
        "columns_name": F.array_join("columns.column_name", ","), "column_count": F.size("columns").cast("bigint"),
        "created_at": F.lit(created_at).cast("timestamp")})
    return full.select(*[F.col(f.name) if f.name in full.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in mappings.schema.fields])


def refresh_mappings(mappings: DataFrame, catalog: DataFrame, row_counts: DataFrame, updated_at: datetime) -> DataFrame:
    """``mappings`` with today's column list, column count and row count of each lookup table.

    ``row_counts`` has table ids and ``total_rows``; where it has none, the old count stays.
    ``updated_at`` changes only in rows where one of the three does. Tables match by their three
    names in any letter case. A row that matches no table of the catalog, or several, stays whole.
    """
    listed = catalog.groupBy(*TABLE_ID).agg(F.array_sort(F.collect_set(F.struct("ordinal_position", "column_name"))).alias("columns"))
    facts = F.struct(F.array_join("columns.column_name", ",").alias("columns_name"), F.size("columns").cast("bigint").alias("column_count"), F.col("total_rows").alias("row_count"))
    counted = listed.join(row_counts.select(*TABLE_ID, "total_rows"), TABLE_ID, "left")
    known = counted.groupBy(*[F.lower(name).alias(f"known_{name}") for name in TABLE_ID]).agg(F.count("*").alias("n"), F.first(facts).alias("today")).filter("n = 1")
    row = F.struct(*[F.col(name) for name in mappings.columns])
    same = [F.lower(F.col("row")[ours]) == F.col(f"known_{theirs}") for ours, theirs in zip(MAPPING_ID, TABLE_ID)]
    joined = mappings.select(row.alias("row")).join(known, same, "left")
    new = {name: F.coalesce(F.col("today")[name], F.col("row")[name]) for name in ("columns_name", "column_count", "row_count")}
    unchanged = reduce(Column.__and__, [value.eqNullSafe(F.col("row")[name]) for name, value in new.items()])
    new["updated_at"] = F.when(unchanged, F.col("row.updated_at")).otherwise(F.lit(updated_at).cast("timestamp"))
    return joined.select(*[new.get(name, F.col("row")[name]).alias(name) for name in mappings.columns])


def reconcile_mappings(edges: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per key that is a likely lookup or has a mapping: its class, mapping rows and status.

    ``filled_rows`` counts the mapping rows that ask for columns. ``status`` is ``CONFIGURED`` if
    there are any, ``NO_COLUMNS`` if there are only others, and ``UNMAPPED`` without mapping rows.
    ``lookup_class`` is NULL where discovery doesn't know the key. Names compare exactly.
    """
    order = F.expr("CASE lookup_class WHEN 'STRONG' THEN 3 WHEN 'CANDIDATE' THEN 2 ELSE 1 END")
    found = edges.filter("column_name_pk IS NOT NULL").groupBy(*[F.col(old).alias(new) for old, new in zip(PK_ID, COLUMN_ID)]).agg(
        F.max_by("lookup_class", order).alias("lookup_class"))
    mapped = mappings.groupBy(*[F.col(old).alias(new) for old, new in zip(MAPPING_ID, COLUMN_ID)]).agg(
        F.count("*").alias("mapping_rows"), F.expr("count_if(data_to_add_into_pipeline != '')").alias("filled_rows"))
    rows = found.join(mapped, COLUMN_ID, "full_outer").fillna(0, ["mapping_rows", "filled_rows"])
    status = F.expr("CASE WHEN filled_rows > 0 THEN 'CONFIGURED' WHEN mapping_rows > 0 THEN 'NO_COLUMNS' ELSE 'UNMAPPED' END")
    return rows.filter(F.col("lookup_class").isin(*LOOKUP_CLASSES) | (F.col("mapping_rows") > 0)).select(
        *COLUMN_ID, "lookup_class", "mapping_rows", "filled_rows", status.alias("status"))
