"""Ready-to-run jobs over an estate folder.

Each job takes a Spark session and the folder holding the estate's Parquet files (the four
metadata tables and one file per readable source table of the ``fieldops`` database) and
returns a DataFrame. Jobs that store tables write them to a fresh folder under the session's
``spark.checkpoint.dir``, so concurrent runs never share state.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.config import FIELD_ESTATE, FIELD_ESTATE_DATABASE, DiscoveryConfig
from keyscout.operators import audit, catalog, links, profile, scoring, worklist
from keyscout.plans import discovery
from keyscout.plans.discovery import EDGES_TABLE, PROFILE_TABLE, Estate, folder_estate
from keyscout.plans.store import TableStore, drop_tables, ensure_columns, free_old_versions, replace_table, stage_table
from keyscout.schemas import (
    CLASSIFIED_EDGE_COLUMNS,
    COLUMN_ID,
    MAPPING_ID,
    PROFILE,
    RESULT_EXTRA_FIELDS,
    SCORED_EDGE_COLUMNS,
    TABLE_ID,
)
from keyscout.sources import fs
from keyscout.sources.catalog import catalog_columns as catalog_columns_of
from keyscout.sources.tables import FrameSource, open_all, preview_rows as preview, scan_table as scan
from keyscout.sources.tsv import snapshot_tsv as snapshot
from keyscout.streaming.key_profile import current_key_profile, file_stream, start_key_profile

log = logging.getLogger("keyscout")

CONFIG = FIELD_ESTATE
# Where the estate's source tables are exposed as files, in the catalog listing of their columns.
FILE_SCHEMA = "files"


def estate(spark: SparkSession, data_dir: str) -> Estate:
    """The estate stored in ``data_dir``."""
    return folder_estate(spark, data_dir, FIELD_ESTATE_DATABASE)


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a fresh folder under the session's shared checkpoint folder."""
    return TableStore(spark, fs.fresh_folder(spark, label))


# ---------------------------------------------------------------- registry and work list

def filter_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of the configured source and table type; enabled is not looked at."""
    return worklist.filter_registry(estate(spark, data_dir).registry, CONFIG.source_type, CONFIG.table_type)


def filter_registry_enabled_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of the configured types that are enabled."""
    return worklist.filter_registry(estate(spark, data_dir).registry, CONFIG.source_type, CONFIG.table_type, True)


def extract_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ids read from every registry row's JSON configuration."""
    return worklist.extract_table_refs(estate(spark, data_dir).registry)


def drop_incomplete_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry table ids with every part present (empty strings kept), repeats kept."""
    return worklist.drop_incomplete_refs(worklist.extract_table_refs(estate(spark, data_dir).registry))


def normalize_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete registry table ids with outer white space of any kind stripped."""
    return worklist.normalize_refs(drop_incomplete_refs(spark, data_dir))


def allow_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned table ids of the allow-listed databases (exact names)."""
    return worklist.allow_databases(normalize_refs(spark, data_dir).distinct(), CONFIG.allowed_databases)


def dedupe_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of the configured registry rows, collapsed across letter case."""
    rows = worklist.filter_registry(estate(spark, data_dir).registry, CONFIG.source_type, CONFIG.table_type)
    refs = worklist.normalize_refs(worklist.drop_incomplete_refs(worklist.extract_table_refs(rows)))
    return worklist.dedupe_refs(refs)


def extract_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, distinct list of tables to profile."""
    return discovery.worklist_of(estate(spark, data_dir), CONFIG)


# ---------------------------------------------------------------- catalogs

def select_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog columns whose name ends in 'id' in any case, across all databases."""
    cat = estate(spark, data_dir).catalog.select(*COLUMN_ID)
    return catalog.select_key_columns(cat, CONFIG.key_pattern)


def restrict_to_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of the work-list tables, matched ignoring case and trailing spaces."""
    e = estate(spark, data_dir)
    return catalog.restrict_to_worklist(e.catalog, discovery.worklist_of(e, CONFIG))


def flag_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the whole catalog with their declared-key flag."""
    e = estate(spark, data_dir)
    return catalog.flag_primary_keys(select_key_columns(spark, data_dir), e.primary_keys)


def key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the work-list tables with their declared-key flag, without counting rows."""
    return discovery.key_catalog_of(estate(spark, data_dir), CONFIG)


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key catalogs computed per allow-listed database, combined and sorted."""
    e = estate(spark, data_dir)
    wl = discovery.worklist_of(e, CONFIG)
    frames = [
        catalog.key_catalog(e.catalog, wl.filter(F.col("database_name") == db), e.primary_keys, CONFIG.key_pattern)
        for db in CONFIG.allowed_databases
    ]
    return catalog.union_catalogs(frames)


def primary_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key members present in the catalog, sorted by table and position."""
    e = estate(spark, data_dir)
    return catalog.primary_key_catalog(e.catalog, e.primary_keys)


def catalog_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key members of the estate's database, one row per member."""
    return catalog.catalog_primary_keys(estate(spark, data_dir).primary_keys, FIELD_ESTATE_DATABASE)


def readable_tables(e: Estate, database: str = FIELD_ESTATE_DATABASE) -> dict[tuple[str, str, str], DataFrame]:
    """Catalog tables of ``database`` that the source can open (metadata collected on the Spark driver)."""
    ids = e.catalog.filter(F.col("database_name") == database).select(*TABLE_ID).distinct().collect()
    return open_all(e.source, sorted(tuple(r) for r in ids))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the readable source tables, from the files' own schemas."""
    tables = readable_tables(estate(spark, data_dir))
    return catalog_columns_of(spark, {(db, FILE_SCHEMA, t): df for (db, _s, t), df in tables.items()})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten catalog rows by database, schema, table and position."""
    cat = estate(spark, data_dir).catalog
    return preview(cat, COLUMN_ID + ["ordinal_position"], 10, TABLE_ID + ["ordinal_position"])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five mapping columns the audits read."""
    return scan(spark, f"{data_dir.rstrip('/')}/{discovery.MAPPINGS_TABLE}.parquet",
                MAPPING_ID + ["data_to_add_into_pipeline"])


# ---------------------------------------------------------------- counts and profiles

def _all_counts(spark: SparkSession, e: Estate) -> DataFrame:
    """Counts of every key column of the readable source tables (each table opened once)."""
    tables = readable_tables(e)
    keys = catalog.select_key_columns(e.catalog.filter(F.col("database_name") == FIELD_ESTATE_DATABASE),
                                      CONFIG.key_pattern)
    columns = sorted(tuple(r) for r in keys.select(*COLUMN_ID).collect() if tuple(r[:3]) in tables)
    return profile.profile_counts(spark, FrameSource(tables), columns, CONFIG.max_columns_per_scan)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every readable source table."""
    tables = readable_tables(estate(spark, data_dir))
    return profile.table_row_counts(spark, FrameSource(tables), list(tables))


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every key column of the readable source tables."""
    return _all_counts(spark, estate(spark, data_dir)).select(*COLUMN_ID, "distinct_values")


def attach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key catalog with table row counts and column distinct counts attached."""
    e = estate(spark, data_dir)
    fs.work_root(spark)
    counts = _all_counts(spark, e).checkpoint()
    return profile.attach_counts(
        discovery.key_catalog_of(e, CONFIG),
        counts.select(*TABLE_ID, "total_rows").distinct(),
        counts.select(*COLUMN_ID, "distinct_values"),
    )


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the registered tables and store it; returns the stored profile."""
    store = new_store(spark, "profile")
    discovery.profile_stage(estate(spark, data_dir), CONFIG, store, profile.run_instant())
    return store.read(PROFILE_TABLE, PROFILE)


def profile_keys_by_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key profile with at most two key columns counted per scan.

    This is the mode for clusters short of disk: only two columns' values are shuffled at a time,
    at the price of more scans of disjoint columns. Counts are the same as with one scan per table.
    """
    config = CONFIG.with_(max_columns_per_scan=2)
    store = new_store(spark, "profile")
    discovery.profile_stage(estate(spark, data_dir), config, store, profile.run_instant())
    return store.read(PROFILE_TABLE, PROFILE)


def _staged_profile(spark: SparkSession, data_dir: str, config: DiscoveryConfig = CONFIG) -> DataFrame:
    e = estate(spark, data_dir)
    batch = profile.profile_keys(discovery.key_catalog_of(e, config), e.source, profile.run_instant(),
                                 config.max_columns_per_scan)
    return stage_table(new_store(spark, "profile"), batch, PROFILE_TABLE)


def split_by_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared-key rows of a fresh key profile."""
    return links.split_by_pk(_staged_profile(spark, data_dir), 1)


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile with HyperLogLog sketch estimates of the distinct counts (1% relative error)."""
    e = estate(spark, data_dir)
    return profile.approx_profile(discovery.key_catalog_of(e, CONFIG), e.source, rsd=0.01)


def stage_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh key profile loaded into a new staging location and read back from it."""
    e = estate(spark, data_dir)
    batch = profile.profile_keys(discovery.key_catalog_of(e, CONFIG), e.source, profile.run_instant())
    return stage_table(new_store(spark, "staging"), batch, f"{PROFILE_TABLE}__staging")


def snapshot_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key profile exported as a tab-separated file and read back with its schema."""
    staged = _staged_profile(spark, data_dir)
    return snapshot(staged, fs.fresh_folder(spark, "snapshot") + "/key_profile.tsv")


# ---------------------------------------------------------------- links and scores

def infer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled key column linked to the same-named keys of its database and schema."""
    return links.infer_links(_staged_profile(spark, data_dir), "schema")


def infer_links_cross_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled key column linked to the same-named keys of its database."""
    return links.infer_links_cross_schema(_staged_profile(spark, data_dir))


def key_reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared key: largest counts, linked columns and mean coverage ratio."""
    return scoring.key_reference_stats(infer_links(spark, data_dir))


def lookup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared key: link count, coverage ratio, size class, name score and lookup score."""
    return scoring.lookup_scores(infer_links(spark, data_dir), CONFIG)


def name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name score of each declared key of the registered tables."""
    keys = key_catalog(spark, data_dir).filter(F.col("is_pk") == 1).select("table_name", "column_name").distinct()
    return scoring.name_score(keys, "table_name", "column_name", CONFIG)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with each key's five metrics written onto its edges."""
    edges = infer_links(spark, data_dir)
    return scoring.attach_scores(scoring.with_metric_columns(edges), scoring.lookup_scores(edges, CONFIG))


def _score_edges_stored(spark: SparkSession, data_dir: str) -> tuple[TableStore, DataFrame]:
    store = new_store(spark, "edges")
    scored = scoring.score_edges(infer_links(spark, data_dir), CONFIG)
    return store, replace_table(store, "edges", scored.select(*SCORED_EDGE_COLUMNS))


def score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored edges, written as the new content of the stored edges table and read back."""
    return _score_edges_stored(spark, data_dir)[1]


def classify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored edges stored, widened with the class columns, then classified in the stored table."""
    store, _ = _score_edges_stored(spark, data_dir)
    widened = ensure_columns(store, "edges", list(RESULT_EXTRA_FIELDS))
    classified = scoring.classify_edges(widened, CONFIG)
    return replace_table(store, "edges", classified.select(*CLASSIFIED_EDGE_COLUMNS))


# ---------------------------------------------------------------- end to end

def _discover(spark: SparkSession, data_dir: str, config: DiscoveryConfig) -> DataFrame:
    return discovery.discover_lookups(estate(spark, data_dir), config, new_store(spark, "discovery"))


def discover_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: registry to the published, classified 23-column edges."""
    return _discover(spark, data_dir, CONFIG)


def discover_lookups_cross_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, linking columns to keys in any schema of the same database."""
    return _discover(spark, data_dir, CONFIG.with_(link_scope="database"))


def discover_lookups_enabled_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over enabled registry rows only."""
    return _discover(spark, data_dir, CONFIG.with_(enabled_only=True))


def select_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key ids of the candidate lookup edges, one per edge."""
    return audit.select_candidates(discover_lookups(spark, data_dir))


def unmatched_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled key columns that name no key in their schema, with their counts."""
    return audit.unmatched_key_columns(discover_lookups(spark, data_dir))


def lookup_summary_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review line per profiled table: size, key counts, inbound links and best lookup class."""
    return audit.lookup_summary_by_table(discover_lookups(spark, data_dir))


# ---------------------------------------------------------------- audits and messages

def raise_alert(findings: DataFrame, logger: logging.Logger = log) -> str | None:
    """Log the one alert line of the findings, if there are any; returns it."""
    rows = audit.alert_summary(findings).take(1)
    if not rows:
        return None
    logger.warning(rows[0]["message"])
    return rows[0]["message"]


def send_report(findings: DataFrame, outbox: str, logger: logging.Logger = log) -> str | None:
    """Write the findings report as text lines to ``outbox``; nothing when there are no findings.

    The lines are written by the executors (one text file per partition, in line order); the
    returned value is the folder written, or None.
    """
    report = audit.findings_report(findings)
    if not report.take(1):
        return None
    report.orderBy("line_no").select("line").write.mode("errorifexists").text(outbox)
    logger.warning("lookup findings report written to %s", outbox)
    return outbox


def _missing_mappings(spark: SparkSession, data_dir: str, config: DiscoveryConfig) -> tuple[TableStore, DataFrame]:
    e = estate(spark, data_dir)
    store = new_store(spark, "audit")
    edges = discovery.discover_lookups(e, config, store)
    return store, audit.audit_mappings(edges, e.mappings)


def _strict_findings(spark: SparkSession, data_dir: str, config: DiscoveryConfig) -> tuple[TableStore, DataFrame]:
    e = estate(spark, data_dir)
    store = new_store(spark, "audit")
    edges = discovery.discover_lookups(e, config, store)
    return store, audit.audit_mappings_strict(edges, e.mappings)


def audit_missing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate edges lacking requested columns in their mapping; raises one alert line."""
    store, findings = _missing_mappings(spark, data_dir, CONFIG)
    stored = stage_table(store, findings, "missing_mappings")
    raise_alert(stored)
    return stored


def audit_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate keys without a usable mapping; sends the text report."""
    store, findings = _strict_findings(spark, data_dir, CONFIG)
    stored = stage_table(store, findings, "strict_findings").orderBy(*MAPPING_ID)
    send_report(stored, f"{store.root}/outbox/report")
    return stored


def audit_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate edges (linked across schemas) whose mapping is absent or NULL."""
    return _missing_mappings(spark, data_dir, CONFIG.with_(link_scope="database"))[1]


def audit_mappings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate keys (linked across schemas) whose mapping is absent, NULL or empty."""
    return _strict_findings(spark, data_dir, CONFIG.with_(link_scope="database"))[1]


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line alert of the missing-mapping findings; no row when there are none."""
    return audit.alert_summary(_missing_mappings(spark, data_dir, CONFIG)[1])


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered lines of the strict findings report; none when there are no findings."""
    return audit.findings_report(_strict_findings(spark, data_dir, CONFIG)[1])


# ---------------------------------------------------------------- table housekeeping

def drop_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery, then drop its result, its intermediate tables and a table that never existed.

    Returns one row per table named: whether it existed and whether it exists afterwards.
    """
    store = new_store(spark, "drop")
    discovery.discover_lookups(estate(spark, data_dir), CONFIG, store)
    names = [f"{PROFILE_TABLE}__staging", EDGES_TABLE, EDGES_TABLE + "__never_written"]
    existed = drop_tables(store, names)
    rows = [(n, bool(existed[n]), store.exists(n)) for n in names]
    return spark.createDataFrame(rows, "table_name string, existed boolean, exists_after boolean")


def free_old_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery twice, drop the staged profile, then free what the first run and the dropped
    table take. Returns each table's number of versions before and after."""
    store, e = new_store(spark, "free"), estate(spark, data_dir)
    for _ in range(2):
        discovery.discover_lookups(e, CONFIG, store)
    drop_tables(store, [f"{PROFILE_TABLE}__staging"])
    return spark.createDataFrame(free_old_versions(store, spare=0), "table_name string, versions_before int, versions_after int")


# ---------------------------------------------------------------- streaming

EVENT_TABLE = "order_event"


def profile_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event table through the stateful key profile and return the final profile."""
    root, name = data_dir.rstrip("/"), f"{EVENT_TABLE}.parquet"
    stream = file_stream(spark, f"{root}/{name}") if fs.is_folder(spark, f"{root}/{name}") else file_stream(spark, root, name)
    keys = [c for c in stream.columns if c.lower().endswith("id")]
    folder = fs.fresh_folder(spark, "event-profile")
    query = start_key_profile(stream, keys, f"{folder}/updates", f"{folder}/checkpoint")
    query.awaitTermination()
    return current_key_profile(spark, f"{folder}/updates")


def fixed_instant(text: str) -> datetime:
    """A UTC instant from ISO text, for runs that must be stamped with a given time."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
