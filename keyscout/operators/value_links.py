"""Links between columns and keys, found or checked by their values.

Both operators start from the distinct values of the columns, with their row counts, which one scan
per table gives. Repeats fall away inside each task, so a value that fills half a table costs no
more than any other. Values then meet by value, whatever column they come from, and no pair of
columns is ever compared on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.functions.text import sql_identifier
from keyscout.operators.profile import number_and_text
from keyscout.schemas import COLUMN_ID, PK_ID

ColumnId = tuple[str, str, str, str]
Tables = dict[tuple[str, str, str], DataFrame]


def column_values(spark: SparkSession, tables: Tables, columns: list[ColumnId]) -> DataFrame:
    """``column_no, number, text, value_rows``: each listed column's distinct values and their rows.

    ``column_no`` is the column's place in ``columns``. Numbers, dates and flags are compared as
    whole numbers, all else as text, so columns of the two kinds share no value. Both are NULL for
    the rows without a value.
    """
    parts = []
    for table_id, df in tables.items():
        kinds = {f.name: f.dataType for f in df.schema.fields}
        entries = []
        for place, column in enumerate(columns):
            if column[:3] == table_id and column[3] in kinds:
                number, text = number_and_text(sql_identifier(column[3]), kinds[column[3]])
                entries.append(f"struct({place} AS column_no, CAST({number} AS BIGINT) AS number, CAST({text} AS STRING) AS text)")
        if entries:
            parts.append(df.selectExpr(f"inline(array({', '.join(entries)}))").groupBy("column_no", "number", "text").agg(F.count("*").alias("value_rows")))
    if not parts:
        return spark.createDataFrame([], "column_no int, number bigint, text string, value_rows bigint")
    return reduce(DataFrame.union, parts)


def _named(spark: SparkSession, columns: list[ColumnId], number: str, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, *c) for i, c in enumerate(columns)], ", ".join([f"{number} int", *(f"{n} string" for n in names)]))


def find_links_by_value(spark: SparkSession, tables: Tables, columns: list[ColumnId], keys: list[ColumnId],
                        least_percent: int = 90) -> DataFrame:
    """Columns whose values are nearly all contained in a key, whatever the column is called.

    ``columns`` and ``keys`` are column ids of ``tables``. One row per column and other key where at
    least ``least_percent`` in a hundred of the column's distinct values occur in the key:
    both ids, ``distinct_values``, ``matched_values``, ``coverage`` (their ratio), and ``name_match``
    when the column's name ends with the key's in any case. Columns without values have no row.

    Values are first counted by the set of columns that hold them. There are few such sets, however
    many values there are, and only the sets are taken apart into columns and keys.
    """
    listed = list(dict.fromkeys([*columns, *keys]))
    places = {c: i for i, c in enumerate(listed)}
    values = column_values(spark, tables, listed).filter("number IS NOT NULL OR text IS NOT NULL")
    held = values.groupBy("number", "text").agg(F.sort_array(F.collect_list("column_no")).alias("holders"))
    sets = held.groupBy("holders").agg(F.count("*").alias("n"))

    def numbers(of: list[ColumnId]) -> Column:
        return F.array(*[F.lit(places[c]) for c in dict.fromkeys(of)]).cast("array<int>")

    shared = sets.select("n", F.explode(F.array_intersect("holders", numbers(columns))).alias("column_no"),
                         F.array_intersect("holders", numbers(keys)).alias("in_keys"))
    # Each set counts once for the column itself, under no key, and once for every key in it.
    counted = shared.select("n", "column_no", F.explode(F.concat(F.array(F.lit(-1)), "in_keys")).alias("key_no"))
    counted = counted.groupBy("column_no", "key_no").agg(F.sum("n").alias("n"))
    totals = counted.filter("key_no = -1").select("column_no", F.col("n").alias("distinct_values"))
    found = counted.filter("key_no >= 0 AND key_no != column_no").withColumnRenamed("n", "matched_values").join(totals, "column_no")
    found = found.filter(F.col("matched_values") * 100 >= F.col("distinct_values") * least_percent)
    return found.join(_named(spark, listed, "column_no", COLUMN_ID), "column_no").join(_named(spark, listed, "key_no", PK_ID), "key_no").select(
        *COLUMN_ID, *PK_ID, "distinct_values", "matched_values", (F.col("matched_values") / F.col("distinct_values")).alias("coverage"),
        F.endswith(F.lower("column_name"), F.lower("column_name_pk")).alias("name_match"))


def orphan_values(values: DataFrame, links: list[tuple[int, int]]) -> DataFrame:
    """``link_no, number, text, value_rows``: the values of linking columns that their key lacks.

    ``values`` comes from :func:`column_values`; a link names the numbers of a column and a key.
    """
    table = values.sparkSession.createDataFrame([(i, *link) for i, link in enumerate(links)], "link_no int, column_no int, key_no int")
    linked = table.groupBy("column_no").agg(F.collect_list(F.struct("link_no", "key_no")).alias("links"))
    held = values.filter("number IS NOT NULL OR text IS NOT NULL").join(linked, "column_no", "left")
    held = held.groupBy("number", "text").agg(
        F.collect_list("column_no").alias("holders"),
        F.flatten(F.collect_list(F.transform("links", lambda link: F.struct(link.link_no.alias("link_no"), link.key_no.alias("key_no"), F.col("value_rows").alias("value_rows"))))).alias("links"))
    lacking = F.filter("links", lambda link: ~F.array_contains("holders", link.key_no))
    return held.select("number", "text", F.inline(lacking)).select("link_no", "number", "text", "value_rows")


def link_counts(values: DataFrame, orphans: DataFrame, columns: list[ColumnId], links: list[tuple[int, int]]) -> DataFrame:
    """One row per link: both column ids, and the linking table's rows, by what the column holds:
    NULL, a value of the key, or an orphan. ``orphan_values`` counts the distinct orphans."""
    spark = values.sparkSession
    table = spark.createDataFrame([(i, *link) for i, link in enumerate(links)], "link_no int, column_no int, key_no int")
    totals = values.groupBy("column_no").agg(
        F.sum("value_rows").alias("total_rows"), F.sum(F.expr("if(number IS NULL AND text IS NULL, value_rows, 0L)")).alias("null_rows"))
    lost = orphans.groupBy("link_no").agg(F.sum("value_rows").alias("orphan_rows"), F.count("*").alias("orphan_values"))
    counts = table.join(totals, "column_no", "left").join(lost, "link_no", "left").fillna(0, ["total_rows", "null_rows", "orphan_rows", "orphan_values"])
    return counts.join(_named(spark, columns, "column_no", COLUMN_ID), "column_no").join(_named(spark, columns, "key_no", PK_ID), "key_no").select(
        *COLUMN_ID, *PK_ID, "total_rows", "null_rows", (F.col("total_rows") - F.col("null_rows") - F.col("orphan_rows")).alias("matched_rows"),
        "orphan_rows", "orphan_values")
