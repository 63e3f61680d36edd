"""The jobs agree with their reference SQL, run by DuckDB over the same files."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from keyscout.plans import jobs
from keyscout.plans import jobs_sql as sql

CASES = {
    "filter_registry": (jobs.filter_registry, sql.FILTER_REGISTRY_SQL),
    "filter_registry_enabled_only": (jobs.filter_registry_enabled_only, sql.FILTER_REGISTRY_ENABLED_ONLY_SQL),
    "extract_table_refs": (jobs.extract_table_refs, sql.EXTRACT_TABLE_REFS_SQL),
    "normalize_refs": (jobs.normalize_refs, sql.NORMALIZE_REFS_SQL),
    "dedupe_refs": (jobs.dedupe_refs, sql.DEDUPE_REFS_SQL),
    "extract_worklist": (jobs.extract_worklist, sql.EXTRACT_WORKLIST_SQL),
    "restrict_to_worklist": (jobs.restrict_to_worklist, sql.RESTRICT_TO_WORKLIST_SQL),
    "key_catalog": (jobs.key_catalog, sql.KEY_CATALOG_SQL),
    "primary_key_catalog": (jobs.primary_key_catalog, sql.PRIMARY_KEY_CATALOG_SQL),
    "catalog_columns": (jobs.catalog_columns, sql.CATALOG_COLUMNS_SQL),
    "preview_rows": (jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    "column_distinct_counts": (jobs.column_distinct_counts, sql.COLUMN_DISTINCT_COUNTS_SQL),
    "attach_counts": (jobs.attach_counts, sql.ATTACH_COUNTS_SQL),
    "lookup_scores": (jobs.lookup_scores, sql.LOOKUP_SCORES_SQL),
    "unmatched_key_columns": (jobs.unmatched_key_columns, sql.UNMATCHED_KEY_COLUMNS_SQL),
    "lookup_summary_by_table": (jobs.lookup_summary_by_table, sql.LOOKUP_SUMMARY_BY_TABLE_SQL),
    "audit_missing_mappings": (jobs.audit_missing_mappings, sql.AUDIT_MISSING_MAPPINGS_SQL),
    "audit_mappings_strict": (jobs.audit_mappings_strict, sql.AUDIT_MAPPINGS_STRICT_SQL),
    "alert_summary": (jobs.alert_summary, sql.ALERT_SUMMARY_SQL),
    "findings_report": (jobs.findings_report, sql.FINDINGS_REPORT_SQL),
    "profile_event_stream": (jobs.profile_event_stream, sql.PROFILE_EVENT_STREAM_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


TIMED_CASES = {
    "profile_keys": (jobs.profile_keys, sql.PROFILE_KEYS_WITHOUT_LOAD_TIMES_SQL),
    "profile_keys_by_groups": (jobs.profile_keys_by_groups, sql.PROFILE_KEYS_WITHOUT_LOAD_TIMES_SQL),
    "infer_links": (jobs.infer_links, sql.INFER_LINKS_WITHOUT_LOAD_TIMES_SQL),
    "infer_links_cross_schema": (jobs.infer_links_cross_schema, sql.INFER_LINKS_CROSS_SCHEMA_WITHOUT_LOAD_TIMES_SQL),
    "score_edges": (jobs.score_edges, sql.SCORE_EDGES_WITHOUT_LOAD_TIMES_SQL),
    "discover_lookups": (jobs.discover_lookups, sql.DISCOVER_LOOKUPS_WITHOUT_LOAD_TIMES_SQL),
    "discover_lookups_cross_schema": (jobs.discover_lookups_cross_schema,
                                      sql.DISCOVER_LOOKUPS_CROSS_SCHEMA_WITHOUT_LOAD_TIMES_SQL),
    "discover_lookups_enabled_only": (jobs.discover_lookups_enabled_only,
                                      sql.DISCOVER_LOOKUPS_ENABLED_ONLY_WITHOUT_LOAD_TIMES_SQL),
    "split_by_pk": (jobs.split_by_pk, sql.SPLIT_BY_PK_WITHOUT_LOAD_TIMES_SQL),
    "stage_table": (jobs.stage_table_job, sql.PROFILE_KEYS_WITHOUT_LOAD_TIMES_SQL),
    "snapshot_tsv": (jobs.snapshot_tsv, sql.PROFILE_KEYS_WITHOUT_LOAD_TIMES_SQL),
    "attach_scores": (jobs.attach_scores, sql.SCORE_EDGES_WITHOUT_LOAD_TIMES_SQL),
    "classify_edges": (jobs.classify_edges, sql.DISCOVER_LOOKUPS_WITHOUT_LOAD_TIMES_SQL),
}


@pytest.mark.parametrize("name", sorted(TIMED_CASES))
def test_timed_job_matches_reference_sql(spark, folder, duck, name):
    job, statement = TIMED_CASES[name]
    df = job(spark, folder)
    stamps = [c for c in df.columns if c.startswith("load_ts")]
    assert df.select(*stamps).distinct().dropna().count() <= 1
    got = Counter(tuple(_norm(v) for v in r) for r in df.drop(*stamps).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.execute(statement).fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, statement = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.execute(statement).fetchall())
    assert got == want
