"""Keys and links held against small invented tables, with results worked out by hand or by brute force."""

import random
from itertools import combinations

from keyscout.operators import key_checks, value_links
from keyscout.operators.load_order import order_loads

DEPOT, VAN = ("shop", "core", "depot"), ("shop", "core", "van")


def _tables(spark):
    return {
        DEPOT: spark.createDataFrame([(1, "N"), (2, "S"), (3, "E"), (4, None)], "DepotId long, Code string"),
        VAN: spark.createDataFrame(
            [(10, 1, 2, None, "N"), (11, 1, 3, 10, "S"), (12, 9, 1, 10, "N"), (13, None, 4, 12, "x"), (13, 2, 4, 12, "x")],
            "VanId long, DepotId long, HomeDepotId long, LeadVanId long, DepotCode string"),
    }


def test_links_follow_values(spark):
    columns = [(*VAN, c) for c in ("VanId", "DepotId", "HomeDepotId", "LeadVanId", "DepotCode")] + [(*DEPOT, "DepotId")]
    keys = [(*DEPOT, "DepotId"), (*DEPOT, "Code"), (*VAN, "VanId")]
    found = value_links.find_links_by_value(spark, _tables(spark), columns, keys, least_percent=60).collect()
    assert sorted((r.column_name, r.column_name_pk, r.distinct_values, r.matched_values, r.name_match) for r in found) == [
        ("DepotCode", "Code", 3, 2, True),
        ("DepotId", "DepotId", 3, 2, True),
        ("HomeDepotId", "DepotId", 4, 4, True),
        ("LeadVanId", "VanId", 2, 2, True),
    ]
    strict = value_links.find_links_by_value(spark, _tables(spark), columns, keys).collect()
    assert {r.column_name for r in strict} == {"HomeDepotId", "LeadVanId"} and all(r.coverage == 1.0 for r in strict)
    assert value_links.find_links_by_value(spark, {}, [], []).count() == 0


def test_orphans_are_counted_and_listed(spark):
    columns = [(*VAN, "DepotId"), (*DEPOT, "DepotId"), (*VAN, "DepotCode"), (*DEPOT, "Code")]
    links = [(0, 1), (2, 3), (0, 3)]  # the last compares numbers with texts
    values = value_links.column_values(spark, _tables(spark), columns)
    orphans = value_links.orphan_values(values, links)
    assert sorted((r.link_no, r.number, r.text, r.value_rows) for r in orphans.filter("link_no < 2").collect()) == [(0, 9, None, 1), (1, None, "x", 2)]
    counts = value_links.link_counts(values, orphans, columns, links).select(
        "column_name", "column_name_pk", "total_rows", "null_rows", "matched_rows", "orphan_rows", "orphan_values")
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("DepotCode", "Code", 5, 0, 3, 2, 1), ("DepotId", "Code", 5, 1, 0, 4, 3), ("DepotId", "DepotId", 5, 1, 3, 1, 1)]


def test_key_faults(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (1, "a"), (2, None), (3, "b")], "`my id` long, code string")
    assert key_checks.key_counts(df, [("my id",), ("my id", "code")]) == {("my id",): (5, 0, 2), ("my id", "code"): (5, 1, 1)}
    assert [tuple(r) for r in key_checks.repeated_members(df, ("my id", "code")).collect()] == [(["1", "a"], 2)]
    assert key_checks.key_counts(df.limit(0), [("code",)]) == {("code",): (0, 0, 0)}


def test_minimal_keys_match_all_sets(spark, monkeypatch):
    monkeypatch.setattr(key_checks, "TRIAL_ROWS", 5)
    draw, names = random.Random(3), ["a", "b", "c", "d"]
    for spread in (2, 3, 4):
        rows = [tuple(draw.randint(0, spread) for _ in names) for _ in range(12)]
        rows = list(dict.fromkeys(rows)) if spread > 2 else rows + rows[:1]
        unique = [s for n in range(1, 5) for s in combinations(range(4), n) if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
        smallest = {tuple(names[i] for i in s) for s in unique if not any(set(t) < set(s) for t in unique)}
        df = spark.createDataFrame([(*r, None) for r in rows], "a long, b long, c long, d long, e long")
        assert set(key_checks.minimal_keys(df, [*names, "e"])) == smallest
    assert key_checks.minimal_keys(df.limit(0), names) == []


def test_tables_load_after_those_they_refer_to(spark):
    tables = spark.createDataFrame([(t,) for t in "abcdefg"], "table_name string")
    # a -> b -> c -> b is a circle of b and c; c -> d; e refers to itself and to a; f stands alone.
    links = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("e", "e"), ("e", "a"), ("e", "d"), ("e", "a"), ("g", "d")]
    found = order_loads(tables, spark.createDataFrame(links, "table_name string, table_name_pk string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {
        "a": (3, False, False, 1), "b": (2, True, False, 1), "c": (2, True, False, 2), "d": (1, False, False, 0),
        "e": (4, False, True, 2), "f": (1, False, False, 0), "g": (2, False, False, 1)}
