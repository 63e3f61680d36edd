"""Column catalogs discovered from the tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.schemas import CATALOG, WORKLIST


def catalog_columns(spark: SparkSession, tables: dict[tuple[str, str, str], DataFrame]) -> DataFrame:
    """Every column of the given tables: table id, name as spelled, 1-based position and the
    Spark type name in lower case (``bigint``, ``string``, ...). Only schemas are read, no rows."""
    rows = [
        (db, schema, table, field.name, position, field.dataType.simpleString().lower())
        for (db, schema, table), df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG)


def catalog_columns_of_spark_catalog(spark: SparkSession, database: str, schemas: list[str]) -> DataFrame:
    """The same listing for tables registered in the Spark catalog, schema by schema."""
    tables = {}
    for schema in schemas:
        for t in spark.catalog.listTables(schema):
            tables[(database, schema, t.name)] = spark.table(f"`{schema}`.`{t.name}`")
    return catalog_columns(spark, tables)


def inline_worklist(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """A work-list relation from literal table ids, unchanged: no trimming, case change or
    de-duplication. An empty list gives an empty three-column relation."""
    return spark.createDataFrame([tuple(r) for r in rows], WORKLIST)
