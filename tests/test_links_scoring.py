from datetime import datetime, timezone

import pytest

from keyscout.config import DiscoveryConfig, Scoring
from keyscout.operators import links, scoring
from keyscout.schemas import PROFILE

T0 = datetime(2026, 7, 2, tzinfo=timezone.utc)

# Invented tables; the scores follow by hand from 0.4 size + 0.3 log10(1 + links) + 0.2 name + 0.1 coverage.
GOLDEN = [
    ("CrewType", "CrewTypeId", 1, 40, 40),
    ("Depot", "DepotId", 1, 800, 800),
    ("Van", "VanId", 1, 20000, 20000),
    ("Van", "CrewTypeId", 0, 20000, 30),
    ("Van", "DepotId", 0, 20000, 400),
    ("Van", "SpareId", 0, 20000, 0),
    ("Trip", "TripId", 1, 2000000, 2000000),
    ("Trip", "VanId", 0, 2000000, 15000),
]
EXPECTED = {
    # 0.4 + 0.3 * 0.4771212547196624 + 0.2 + 0.1 * (1 + 30 / 40) / 2
    ("CrewType", "CrewTypeId"): (2, "SMALL", 1, 0.875, 0.8306363764158987, True, "STRONG"),
    # 0.4 + 0.3 * 0.4771212547196624 + 0.1 * (1 + 400 / 800) / 2
    ("Depot", "DepotId"): (2, "SMALL", 0, 0.75, 0.6181363764158987, True, "CANDIDATE"),
    # 0.4 * 0.6 + 0.3 * 0.4771212547196624 + 0.1 * (1 + 15000 / 20000) / 2
    ("Van", "VanId"): (2, "MEDIUM", 0, 0.875, 0.4706363764158987, False, "OTHER"),
    # 0.3 * 0.3010299956639812 + 0.1
    ("Trip", "TripId"): (1, "LARGE", 0, 1.0, 0.1903089986991944, False, "OTHER"),
}


def _profile(spark, rows, db="shop", schema="core"):
    return spark.createDataFrame([(db, schema, t, c, pk, n, d, T0) for t, c, pk, n, d in rows], PROFILE)


def _classified(spark, rows, config=DiscoveryConfig()):
    edges = links.infer_links(_profile(spark, rows))
    return scoring.classify_edges(scoring.score_edges(edges, config), config)


def test_golden_profile_scores(spark):
    out = _classified(spark, GOLDEN).collect()
    assert len(out) == 8
    for r in out:
        if r["column_name_pk"] is None:
            assert (r["table_name"], r["column_name"]) == ("Van", "SpareId")
            assert (r["pk_lookup_score"], r["is_lookup_flag"], r["lookup_class"]) == (None, False, "OTHER")
            continue
        exp = EXPECTED[(r["table_name_pk"], r["column_name_pk"])]
        got = (r["pk_num_fk_columns"], r["pk_size_class"], r["pk_name_score"], r["pk_avg_fk_ratio"],
               r["pk_lookup_score"], r["is_lookup_flag"], r["lookup_class"])
        assert got[:3] == exp[:3] and got[5:] == exp[5:]
        assert got[3] == pytest.approx(exp[3], abs=1e-12) and got[4] == pytest.approx(exp[4], abs=1e-12)


def test_same_named_keys_fan_out(spark):
    rows = [(t, "Id", 1, 10, 10) for t in ("A", "B", "C")]
    out = links.infer_links(_profile(spark, rows)).collect()
    assert len(out) == 9
    stats = scoring.key_reference_stats(links.infer_links(_profile(spark, rows))).collect()
    assert sorted(r["pk_num_fk_columns"] for r in stats) == [3, 3, 3]


def test_cross_schema_links_are_a_superset(spark):
    prof = _profile(spark, [("Site", "SiteId", 1, 5, 5)], schema="ref").unionByName(
        _profile(spark, [("Order", "SiteId", 0, 50, 4), ("Order", "ParentSiteId", 0, 50, 4)], schema="maint"))
    within = {(r["table_name"], r["table_name_pk"]) for r in links.infer_links(prof).collect()}
    across = {(r["table_name"], r["table_name_pk"]) for r in links.infer_links_cross_schema(prof).collect()}
    assert ("Order", None) in within and ("Order", "Site") in across and ("Site", "Site") in within
    assert {p for p in within if p[1] is not None} <= across


def test_prefix_stripped_matching(spark):
    rows = [("orders", "o_custkey", 0, 100, 10), ("customer", "c_custkey", 1, 10, 10)]
    out = links.infer_links(_profile(spark, rows), match_key_strip="^[a-z]_").collect()
    assert {(r["column_name"], r["column_name_pk"]) for r in out} == {("o_custkey", "c_custkey"), ("c_custkey", "c_custkey")}


def test_zero_distinct_key_has_null_ratio(spark):
    out = scoring.lookup_scores(links.infer_links(_profile(spark, [("T", "TId", 1, 5, 0)])), DiscoveryConfig()).collect()[0]
    assert out["pk_avg_fk_ratio"] is None and out["pk_lookup_score"] == pytest.approx(0.4 + 0.3 * 0.3010299956639812)


def test_size_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (None, 9999, 10000, 99999, 100000, 999999, 1000000)], "rows bigint")
    got = [(r["pk_size_class"], r["s_size"]) for r in scoring.size_class(df).collect()]
    assert got == [("UNKNOWN", 0.0), ("SMALL", 1.0), ("MEDIUM", 0.6), ("MEDIUM", 0.6), ("MEDIUM", 0.0),
                   ("MEDIUM", 0.0), ("LARGE", 0.0)]


def test_thresholds_inclusive(spark):
    df = spark.createDataFrame([(100000, 9, 1, 1.0), (100000, 9, 1, 0.0), (1000000, 9, 1, 1.0)],
                               "rows bigint, links bigint, name bigint, ratio double")
    scored = scoring.lookup_score(df).withColumn("is_pk_pk", df.links * 0 + 1)
    scored = scored.withColumnsRenamed({"links": "pk_num_fk_columns", "score": "pk_lookup_score"})
    scored = scoring.size_class(scored, "rows")
    got = [(round(r["pk_lookup_score"], 12), r["is_lookup_flag"], r["lookup_class"])
           for r in scoring.classify_lookups(scored, Scoring()).collect()]
    assert got == [(0.6, True, "CANDIDATE"), (0.5, False, "CANDIDATE"), (0.6, False, "OTHER")]


def test_classes_never_null(spark):
    df = spark.createDataFrame([(None, None, None, None), (1, 1, "SMALL", None), (1, None, "SMALL", 0.9)],
                               "is_pk_pk bigint, pk_num_fk_columns bigint, pk_size_class string, pk_lookup_score double")
    got = [(r["is_lookup_flag"], r["lookup_class"]) for r in scoring.classify_lookups(df).collect()]
    assert got == [(False, "OTHER")] * 3
