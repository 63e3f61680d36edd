from pyspark.sql import functions as F

from keyscout.plans import discovery, jobs
from keyscout.plans.store import TableStore
from keyscout.schemas import CLASSIFIED_EDGE_COLUMNS, REGISTRY


def test_empty_registry_gives_empty_typed_result(spark, sf_small, scratch):
    e = jobs.estate(spark, sf_small)
    e.registry = spark.createDataFrame([], REGISTRY)
    out = discovery.discover_lookups(e, jobs.CONFIG, TableStore(spark, scratch))
    assert out.count() == 0 and out.columns == CLASSIFIED_EDGE_COLUMNS


def test_rerun_after_stop_keeps_published_result(spark, sf_small, scratch):
    e = jobs.estate(spark, sf_small)
    store = TableStore(spark, scratch)
    first = discovery.discover_lookups(e, jobs.CONFIG, store)
    first_rows = sorted(tuple(r)[:7] + tuple(r)[8:15] + tuple(r)[16:] for r in first.collect())
    discovery.profile_stage(e, jobs.CONFIG, store, jobs.profile.run_instant())
    seen = store.read(discovery.EDGES_TABLE).collect()
    assert sorted(tuple(r)[:7] + tuple(r)[8:15] + tuple(r)[16:] for r in seen) == first_rows
    third = discovery.discover_lookups(e, jobs.CONFIG, store)
    assert sorted(tuple(r)[:7] + tuple(r)[8:15] + tuple(r)[16:] for r in third.collect()) == first_rows
    stored = store.read(discovery.PROFILE_TABLE)
    assert stored.count() == stored.select(*stored.columns[:4]).distinct().count()
    first_ts = first.select(F.min("load_ts")).first()[0]
    assert stored.filter(F.col("load_ts") == F.lit(first_ts)).count() == stored.count()


def test_laws_of_discovery(spark, sf_small):
    within = jobs.discover_lookups(spark, sf_small)
    across = jobs.discover_lookups_cross_schema(spark, sf_small)
    enabled = jobs.discover_lookups_enabled_only(spark, sf_small)
    pairs = lambda df: {tuple(r) for r in df.select(*CLASSIFIED_EDGE_COLUMNS[:4], *CLASSIFIED_EDGE_COLUMNS[8:12]).collect()}
    matched = {p for p in pairs(within) if p[4] is not None}
    assert matched <= pairs(across)
    ids = lambda df: {tuple(r) for r in df.select(*CLASSIFIED_EDGE_COLUMNS[:4]).distinct().collect()}
    assert ids(enabled) <= ids(within)
    pks = within.filter("is_pk = 1")
    assert pks.filter("table_name = table_name_pk AND column_name = column_name_pk").select(*CLASSIFIED_EDGE_COLUMNS[:4]).distinct().count() \
        == pks.select(*CLASSIFIED_EDGE_COLUMNS[:4]).distinct().count()
    scores = [r[0] for r in within.select("pk_lookup_score").dropna().collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert within.filter("lookup_class IS NULL OR is_lookup_flag IS NULL").count() == 0
