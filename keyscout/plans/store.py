"""Stored tables with safe replacement on plain Parquet.

Parquet folders cannot be changed in place, and overwriting a folder that a query is reading
fails or loses data. So every write makes a **new version folder** next to the old ones:

    <root>/<table>/v<epoch-micros>-<random>/part-*.parquet   (+ _SUCCESS when complete)

Readers take the newest version that holds ``_SUCCESS``, which Spark's commit protocol writes
only after every task's output has been committed. Until then they keep reading the previous
complete version, so a run that stops midway never exposes a partial or empty table. Dropping a
table writes a ``_DROPPED`` marker version. Version folders made by earlier runs are never
deleted by this code; folders this store made itself in the same run can be cleaned up with
:meth:`TableStore.discard_own_versions`.

The tables kept here (profiles, edges, findings) are metadata-sized, so rewriting a whole
version per change is cheap even when the profiled tables hold petabytes.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyscout.functions.text import sql_identifier as q, sql_string
from keyscout.sources import fs

_SUCCESS = "_SUCCESS"
_DROPPED = "_DROPPED"


class DuplicateKeyError(ValueError):
    """The batch merged into a table repeats a key."""


class TableStore:
    """Named, versioned Parquet tables under one root folder.

    One writer per table at a time: concurrent runs should use separate roots (the jobs do).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: dict[str, list[str]] = {}
        self._last_stamp = 0

    # ----- paths and versions -----
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        return [c for c in fs.list_children(self.spark, self.table_path(name)) if re.match(r"v\d+-", c)]

    def current_version(self, name: str) -> str | None:
        """Path of the newest complete version, or None if the table is absent or dropped."""
        base = self.table_path(name)
        for version in reversed(self._versions(name)):
            path = f"{base}/{version}"
            if fs.exists(self.spark, f"{path}/{_DROPPED}"):
                return None
            if fs.exists(self.spark, f"{path}/{_SUCCESS}"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _new_version_path(self, name: str) -> str:
        # After every version there is, also those written by a machine whose clock is ahead.
        newest = max((int(v[1:].split("-")[0]) for v in self._versions(name)), default=0)
        self._last_stamp = max(self._last_stamp + 1, newest + 1, time.time_ns() // 1000)
        path = f"{self.table_path(name)}/v{self._last_stamp:020d}-{uuid.uuid4().hex[:8]}"
        self._own_versions.setdefault(name, []).append(path)
        return path

    # ----- reading and writing -----
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} does not exist in {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's new version; readers switch only when it is complete."""
        path = self._new_version_path(name)
        df.write.mode("errorifexists").parquet(path)
        if not fs.exists(self.spark, f"{path}/{_SUCCESS}"):
            fs.touch(self.spark, f"{path}/{_SUCCESS}")
        return path

    def drop(self, name: str) -> bool:
        """Mark the table dropped; True if it existed. A missing table is not an error."""
        if not self.exists(name):
            return False
        path = self._new_version_path(name)
        fs.mkdirs(self.spark, path)
        fs.touch(self.spark, f"{path}/{_DROPPED}")
        return True

    def discard_own_versions(self, name: str, keep_current: bool = True) -> None:
        """Delete version folders of ``name`` that this store wrote in this run."""
        current = self.current_version(name) if keep_current else None
        kept = []
        for path in self._own_versions.get(name, []):
            if path == current:
                kept.append(path)
            else:
                fs.delete_own(self.spark, path)
        self._own_versions[name] = kept

    def own_tables(self) -> list[str]:
        """Names of the tables that this store wrote in this run."""
        return sorted(self._own_versions)

    def discard_replaced_versions(self, name: str, spare: int) -> tuple[int, int]:
        """Delete own versions but the current one and the ``spare`` complete ones before it.

        Returns how many version folders the table had, and has now."""
        versions, current = self._versions(name), self.current_version(name)
        paths = [f"{self.table_path(name)}/{v}" for v in versions]
        older = [p for p in paths if p != current and fs.exists(self.spark, f"{p}/{_SUCCESS}")]
        kept = {current, *older[len(older) - spare :]} if current else {paths[-1]}  # the mark of a dropped table
        gone = [p for p in paths if p not in kept and p in self._own_versions.get(name, [])]
        for path in gone:
            fs.delete_own(self.spark, path)
        self._own_versions[name] = [p for p in self._own_versions.get(name, []) if p not in gone]
        return len(versions), len(versions) - len(gone)


# ----- operators over stored tables -----

def stage_table(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Write a batch to a new staging version and return it read back from storage.

    The returned DataFrame reads the written files, so later steps do not recompute the batch
    and its lineage is cut.
    """
    store.write(name, df)
    return store.read(name, df.schema)


def ensure_table(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Create an empty typed table if it is absent; an existing one is left untouched."""
    if not store.exists(name):
        store.write(name, store.spark.createDataFrame([], schema))
    return store.read(name, schema)


def append_rows(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Append rows as a new version (old rows plus new ones)."""
    current = store.read(name)
    store.write(name, current.unionByName(df.select(*current.columns)))
    return store.read(name, current.schema)


DUPLICATE_KEY_MESSAGE = "merge source repeats key "


def upsert_changed(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str],
                   check_duplicates: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` by key; returns the merged rows (nothing is written).

    New keys are inserted; a key present on both sides keeps its target row (old time stamps
    included) when every ``compare`` column is equal, NULL equal to NULL, and takes the source
    row otherwise; target-only rows stay. Nothing is deleted. Keys compare with plain equality.
    Merging the same source twice changes nothing.

    The merge is one full outer join on the keys, so each side is shuffled once by key. Repeated
    source keys are detected inside that same shuffle (a count per key over the source's key
    partitioning, which the join reuses) and fail the job; :func:`merge_into` reports them as
    :class:`DuplicateKeyError`.
    """
    columns = target.columns
    t = target.selectExpr(*[f"{q(c)} AS {q('_t_' + c)}" for c in columns], "true AS _in_t")
    s = source.selectExpr(*[f"{q(c)} AS {q('_s_' + c)}" for c in columns], "true AS _in_s")
    if check_duplicates:
        s = s.selectExpr("*", f"count(1) OVER (PARTITION BY {', '.join(q('_s_' + k) for k in keys)}) AS _n_s")
    cond = F.expr(" AND ".join(f"{q('_t_' + k)} = {q('_s_' + k)}" for k in keys))
    joined = t.join(s, cond, "full_outer")
    same = " AND ".join(f"{q('_t_' + c)} <=> {q('_s_' + c)}" for c in compare) or "true"
    take_source = f"(_in_t IS NULL OR (_in_s IS NOT NULL AND NOT ({same})))"
    out = [f"CASE WHEN {take_source} THEN {q('_s_' + c)} ELSE {q('_t_' + c)} END AS {q(c)}" for c in columns]
    if check_duplicates:
        key_text = "to_json(named_struct(" + ", ".join(f"{sql_string(k)}, {q('_s_' + k)}" for k in keys) + "))"
        # A filter stays in the plan whichever columns are read.
        joined = joined.filter(f"CASE WHEN _n_s > 1 THEN CAST(raise_error(concat({sql_string(DUPLICATE_KEY_MESSAGE)}, {key_text})) "
                               f"AS BOOLEAN) ELSE true END")
    return joined.selectExpr(*out)


def merge_into(store: TableStore, name: str, source: DataFrame, keys: list[str], compare: list[str],
               schema: StructType | None = None, staged: bool = False) -> DataFrame:
    """Stage ``source`` (unless it is ``staged`` already), merge it into the stored table ``name``
    and write the result as a new version. Readers keep the previous version if the merge fails.

    A table that does not exist yet merges as an empty one. Returns the merged table read back.
    """
    schema = schema or source.schema
    if store.exists(name):
        target = store.read(name, schema)
    else:
        target = store.spark.createDataFrame([], schema)
    if not staged:
        source = stage_table(store, source.select(*target.columns), f"{name}__staging")
    merged = upsert_changed(target, source.select(*target.columns), keys, compare)
    try:
        store.write(name, merged)
    except Exception as exc:
        if DUPLICATE_KEY_MESSAGE in str(exc):
            raise DuplicateKeyError(_duplicate_detail(str(exc))) from None
        raise
    return store.read(name, schema)


def _duplicate_detail(text: str) -> str:
    start = text.index(DUPLICATE_KEY_MESSAGE)
    return text[start:].splitlines()[0]


def replace_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a stored table with a query result in full; readers see the old content until the
    new version is complete."""
    store.write(name, df)
    return store.read(name, df.schema)


def ensure_columns(store: TableStore, name: str, fields: list[StructField]) -> DataFrame:
    """Add missing nullable columns (as typed NULLs) to a stored table by rewriting it as a new
    version; columns already present keep their values and types. Running it again changes nothing."""
    current = store.read(name)
    missing = [f for f in fields if f.name not in current.columns]
    if missing:
        store.write(name, current.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]))
    return store.read(name)


def drop_tables(store: TableStore, names: list[str]) -> dict[str, bool]:
    """Drop tables; a table that does not exist is no error. Returns which ones existed."""
    return {name: store.drop(name) for name in names}


def free_old_versions(store: TableStore, spare: int = 1) -> list[tuple[str, int, int]]:
    """Deletes replaced and dropped versions that this store wrote in this run.

    ``(table, versions before, versions after)`` for each table written. The current version always
    stays, and so do the ``spare`` newest complete ones before it, for readers that opened the table
    before it was replaced; they must be done before as many further versions are written. Versions
    of other runs are left alone, as others may read them.
    """
    return [(name, *store.discard_replaced_versions(name, spare)) for name in store.own_tables()]
