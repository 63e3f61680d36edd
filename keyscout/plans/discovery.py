"""The end-to-end lookup discovery: registry to published, classified edges.

Stages, each a lazy DataFrame plan that Spark optimizes as a whole:

1. **Work list**: filter the registry, read table ids from JSON, clean and allow-list them.
2. **Key catalog**: key columns of the listed tables with their declared-PK flag.
3. **Profile**: one aggregate per readable table; the batch is staged, then merged into the
   stored profile by column id (unchanged rows keep their old load time).
4. **Edges**: name links from the staged profile, per-key scores and classes, written as the new
   version of the published table, which readers see only once it is complete.

A run that stops after stage 3 leaves the published table as the previous run left it; the next
run recomputes the edges from its own profile, so nothing is duplicated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyscout.config import DiscoveryConfig
from keyscout.functions.text import project
from keyscout.operators.catalog import key_catalog
from keyscout.operators.links import infer_links
from keyscout.operators.profile import profile_keys, run_instant
from keyscout.operators.scoring import classify_edges, score_edges
from keyscout.operators.worklist import extract_worklist
from keyscout.plans.store import TableStore, merge_into, replace_table, stage_table
from keyscout.schemas import CLASSIFIED_EDGES, COLUMN_ID, PROFILE
from keyscout.sources.tables import FolderSource, TableSource

PROFILE_TABLE = "key_profile"
EDGES_TABLE = "lookup_edges"
PROFILE_COMPARE = ["is_pk", "total_rows", "distinct_values"]


@dataclass
class Estate:
    """The metadata of a database estate and a way to open its tables."""

    registry: DataFrame
    catalog: DataFrame
    primary_keys: DataFrame
    mappings: DataFrame | None
    source: TableSource
    # A work list to use instead of the one extracted from the registry.
    worklist: DataFrame | None = None


# Names of the metadata tables inside an estate folder.
REGISTRY_TABLE = "extraction_registry"
CATALOG_TABLE = "column_catalog"
PRIMARY_KEYS_TABLE = "key_constraints"
MAPPINGS_TABLE = "lookup_mappings"


def folder_estate(spark: SparkSession, folder: str, database: str) -> Estate:
    """An estate stored as Parquet files in one folder: the four metadata tables, plus one file
    per readable source table of ``database``, named by the table."""
    folder = folder.rstrip("/")
    names = [REGISTRY_TABLE, CATALOG_TABLE, PRIMARY_KEYS_TABLE, MAPPINGS_TABLE]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        registry, catalog, primary_keys, mappings = pool.map(
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), names)
    return Estate(registry=registry, catalog=catalog, primary_keys=primary_keys, mappings=mappings,
                  source=FolderSource(spark, folder, database))


def worklist_of(estate: Estate, config: DiscoveryConfig) -> DataFrame:
    if estate.worklist is not None:
        return estate.worklist
    return extract_worklist(estate.registry, config)


def key_catalog_of(estate: Estate, config: DiscoveryConfig) -> DataFrame:
    return key_catalog(estate.catalog, worklist_of(estate, config), estate.primary_keys, config.key_pattern)


def profile_stage(estate: Estate, config: DiscoveryConfig, store: TableStore, load_ts: datetime) -> DataFrame:
    """Profile the listed tables, stage the batch and merge it into the stored profile.

    Returns the staged batch (this run's rows, read back from storage)."""
    batch = profile_keys(key_catalog_of(estate, config), estate.source, load_ts, config.max_columns_per_scan)
    staged = stage_table(store, batch, f"{PROFILE_TABLE}__staging")
    merge_into(store, PROFILE_TABLE, staged, COLUMN_ID, PROFILE_COMPARE, PROFILE, staged=True)
    return staged


def classified_edges(profile: DataFrame, config: DiscoveryConfig) -> DataFrame:
    """Links, scores and classes of a profile (lazy)."""
    edges = infer_links(profile, config.link_scope, config.match_key_strip)
    return classify_edges(score_edges(edges, config), config)


def publish_stage(profile: DataFrame, config: DiscoveryConfig, store: TableStore) -> DataFrame:
    """Compute the classified edges of a profile and replace the published table with them."""
    return replace_table(store, EDGES_TABLE, project(classified_edges(profile, config), CLASSIFIED_EDGES.fieldNames()))


def discover_lookups(estate: Estate, config: DiscoveryConfig, store: TableStore,
                     load_ts: datetime | None = None) -> DataFrame:
    """The whole job; returns the published 23-column table read back."""
    load_ts = load_ts or run_instant()
    profile = profile_stage(estate, config, store, load_ts)
    return publish_stage(profile, config, store)
