"""Columns of lookup tables added to the tables that refer to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.functions.text import quote_column as c

#: Lookup tables of so many rows are sent to every task whole.
SMALL_LOOKUP_ROWS = 100_000
#: An id is common if it stands in more than one of so many rows. There are fewer such ids than that.
COMMON_SHARE = 1000


@dataclass(frozen=True)
class Wish:
    """``columns`` of ``table`` are wanted wherever ``id_column`` names its ``key_column``."""

    id_column: str
    table: DataFrame
    key_column: str
    columns: tuple[str, ...]


def _attach(df: DataFrame, id_column: str, lookup: DataFrame, name: str) -> DataFrame:
    """``df`` with the struct ``found`` of the lookup row whose ``key`` is in ``id_column``, as ``name``.

    ``df`` has its original columns in a struct ``row``."""
    if lookup.limit(SMALL_LOOKUP_ROWS + 1).count() <= SMALL_LOOKUP_ROWS:
        return df.join(F.broadcast(lookup), c(id_column) == F.col("key"), "left").withColumnRenamed("found", name).drop("key")
    # Rows without an id, or with a common one, would pile up in a few partitions of a join by id.
    ids = df.groupBy(c(id_column).alias("id")).agg(F.count("*").alias("n")).filter("id IS NOT NULL")
    most = df.count() // COMMON_SHARE
    common = lookup.join(F.broadcast(ids.filter(F.col("n") > most)), F.col("id") == F.col("key")).select(F.col("key").alias("common_key"), F.col("found").alias("common_found"))
    df = df.join(F.broadcast(common), c(id_column) == F.col("common_key"), "left")
    rest = F.when(F.col("common_key").isNull(), c(id_column))
    spread = F.when(rest.isNull(), F.pmod(F.xxhash64("row"), F.lit(COMMON_SHARE))).otherwise(0)
    df = df.withColumns({"rest_id": rest, "spread": spread})
    joined = df.join(lookup.withColumn("at", F.lit(0).cast("bigint")), (F.col("rest_id") == F.col("key")) & (F.col("spread") == F.col("at")), "left")
    return joined.withColumn(name, F.coalesce("common_found", "found")).drop("common_key", "common_found", "rest_id", "spread", "key", "found", "at")


def add_lookup_columns(df: DataFrame, wishes: list[Wish]) -> DataFrame:
    """``df`` with the wanted columns, each named after the id column, an underscore and its own name.

    Every row stays once, with its columns unchanged. An id that is NULL or has no lookup row gives
    NULL. If several lookup rows have one id, the first by their wanted values is used whole.
    """
    out, added = df.select(F.struct(*map(c, df.columns)).alias("row")), []
    for place, wish in enumerate(wishes):
        found = F.struct(*[c(name).alias(f"w{i}") for i, name in enumerate(wish.columns)])
        lookup = wish.table.filter(c(wish.key_column).isNotNull()).groupBy(c(wish.key_column).alias("key")).agg(F.min(found).alias("found"))
        out = _attach(out.withColumn("own_id", F.col("row")[wish.id_column]), "own_id", lookup, f"wish{place}").drop("own_id")
        added += [F.col(f"wish{place}.w{i}").alias(f"{wish.id_column}_{name}") for i, name in enumerate(wish.columns)]
    return out.select("row.*", *added)
