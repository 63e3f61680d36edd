"""Where the profiled tables come from.

A *table source* opens a table id ``(database, schema, table)`` as a DataFrame, or answers ``None``
when the table cannot be read. The profile then records NULL counts for it and goes on; one bad
table never stops a run. Sources:

* :class:`FolderSource`: one Parquet file or folder per table, named by the table, all belonging
  to one database (files carry no schema, so any schema name resolves).
* :class:`CatalogSource`: tables of the Spark catalog, ``database.schema.table`` or ``schema.table``.
* :class:`FrameSource`: DataFrames given by the caller, for example filtered snapshots.
* :class:`ChainSource`: the first source that can open the table wins.

JDBC databases are opened through :func:`keyscout.sources.jdbc.JdbcSource`.
"""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class TableSource(Protocol):
    def open(self, database: str, schema: str, table: str) -> DataFrame | None: ...


class FolderSource:
    """Tables stored as ``<root>/<table>.parquet`` for one database."""

    def __init__(self, spark: SparkSession, root: str, database: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.suffix = suffix

    def path_of(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def open(self, database: str, schema: str, table: str) -> DataFrame | None:
        if database != self.database or not table or "/" in table:
            return None
        try:
            # A table name is not a path pattern.
            return self.spark.read.parquet(re.sub(r"([\[\]{}*?\\])", r"\\\1", self.path_of(table)))
        except (PySparkException, Py4JJavaError) as error:
            log.warning("cannot read table %s.%s.%s: %s", database, schema, table, error)
            return None


class CatalogSource:
    """Tables registered in the Spark catalog."""

    def __init__(self, spark: SparkSession, use_database_as_catalog: bool = False):
        self.spark = spark
        self.use_database_as_catalog = use_database_as_catalog

    def open(self, database: str, schema: str, table: str) -> DataFrame | None:
        parts = [database, schema, table] if self.use_database_as_catalog else [schema, table]
        name = ".".join("`" + p.replace("`", "``") + "`" for p in parts)
        try:
            return self.spark.table(name)
        except AnalysisException:
            return None


class FrameSource:
    """DataFrames supplied by the caller, keyed by exact table id."""

    def __init__(self, frames: dict[tuple[str, str, str], DataFrame]):
        self.frames = dict(frames)

    def open(self, database: str, schema: str, table: str) -> DataFrame | None:
        return self.frames.get((database, schema, table))


class ChainSource:
    """Try several sources in order."""

    def __init__(self, *sources: TableSource):
        self.sources = sources

    def open(self, database: str, schema: str, table: str) -> DataFrame | None:
        for source in self.sources:
            df = source.open(database, schema, table)
            if df is not None:
                return df
        return None


def open_all(source: TableSource, table_ids: list[tuple[str, str, str]],
             parallelism: int = 16) -> dict[tuple[str, str, str], DataFrame]:
    """Open many tables at once; returns the ones that could be opened, in the given order.

    Opening a table costs driver-side work (listing files, reading a Parquet footer or a JDBC
    schema), so tables are opened from a small thread pool; Spark accepts concurrent submissions.
    """
    ids = list(dict.fromkeys(table_ids))
    if len(ids) <= 1 or parallelism <= 1:
        opened = [source.open(*t) for t in ids]
    else:
        with ThreadPoolExecutor(max_workers=min(parallelism, len(ids))) as pool:
            opened = list(pool.map(lambda t: source.open(*t), ids))
    return {t: df for t, df in zip(ids, opened) if df is not None}


def scan_table(spark: SparkSession, source: str | DataFrame, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read the chosen columns of a stored table: a catalog name, a path or a DataFrame.

    Only the chosen columns reach the scan's read schema, so a wide table costs no more than its
    selected columns.
    """
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or ":" in source:
        df = spark.read.format(fmt).load(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def preview_rows(df: DataFrame, columns: list[str], n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a stated order when one is given (a top-n; only n rows leave each task)."""
    out = df.select(*columns) if not order_by else df.select(*dict.fromkeys(columns + order_by))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n).select(*columns)
