from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keyscout.operators import profile
from keyscout.schemas import KEY_CATALOG
from keyscout.sources.tables import FrameSource

T0 = datetime(2026, 7, 2, tzinfo=timezone.utc)


def _keys(spark, rows):
    return spark.createDataFrame(rows, KEY_CATALOG)


def test_counts_nulls_empty_and_unreadable(spark):
    data = spark.createDataFrame([(1, None, "a"), (1, None, "A"), (2, None, "a "), (None, None, None)],
                                 "AId bigint, NoneId bigint, CodeId string")
    empty = spark.createDataFrame([], "EmptyId bigint")
    source = FrameSource({("db", "s", "t"): data, ("db", "s", "e"): empty})
    keys = _keys(spark, [("db", "s", "t", "AId", 1), ("db", "s", "t", "NoneId", 0), ("db", "s", "t", "CodeId", 0),
                         ("db", "s", "e", "EmptyId", 1), ("db", "s", "gone", "GoneId", 1)])
    got = {r["column_name"]: (r["total_rows"], r["distinct_values"]) for r in profile.profile_keys(keys, source, T0).collect()}
    assert got == {"AId": (4, 2), "NoneId": (4, 0), "CodeId": (4, 3), "EmptyId": (0, 0), "GoneId": (None, None)}


def test_odd_identifiers(spark):
    names = ["a.b Id", "q'Id", "back`tickId", "br]Id", "sp aceId"]
    data = spark.createDataFrame([(1, 2, 3, 4, 5), (1, 3, 3, 4, 6)], ", ".join(f"`{n.replace('`', '``')}` bigint" for n in names))
    keys = _keys(spark, [("db", "s", "t", n, 0) for n in names])
    got = {r["column_name"]: r["distinct_values"] for r in profile.profile_keys(keys, FrameSource({("db", "s", "t"): data}), T0).collect()}
    assert got == {"a.b Id": 1, "q'Id": 2, "back`tickId": 1, "br]Id": 1, "sp aceId": 2}


def test_wide_tables_split_and_partitioning_do_not_change_counts(spark):
    base = spark.range(0, 5000).select(*[(F.col("id") % (k + 3)).alias(f"c{k}Id") for k in range(7)])
    keys = _keys(spark, [("db", "s", "t", f"c{k}Id", 0) for k in range(7)])

    def counts(df, width):
        out = profile.profile_keys(keys, FrameSource({("db", "s", "t"): df}), T0, max_columns_per_scan=width)
        return sorted((r["column_name"], r["total_rows"], r["distinct_values"]) for r in out.collect())

    expected = [(f"c{k}Id", 5000, k + 3) for k in range(7)]
    assert counts(base, 64) == expected
    assert counts(base, 2) == expected
    assert counts(base.repartition(13), 3) == expected


def test_one_scan_per_table_with_key_columns_only(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/work_order.parquet")
    out = profile.table_counts(df, ("fieldops", "maint", "work_order"), ["WorkOrderId", "SiteId", "IsValid"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Description" not in plan and "CreatedAt" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_wide_table_is_read_once(spark, scratch):
    names = [f"c{k}Id" for k in range(36)]
    spark.range(0, 500).select(*[(F.col("id") % (k + 1)).alias(c) for k, c in enumerate(names)]).write.parquet(f"{scratch}/wide")
    out = profile.table_counts(spark.read.parquet(f"{scratch}/wide"), ("db", "s", "t"), names)
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert [(r["total_rows"], r["distinct_values"]) for r in out.collect()] == [(500, k + 1) for k in range(36)]


def test_values_of_every_type_are_told_apart(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (0D, true, DATE'2024-01-01', TIMESTAMP'2024-01-01 00:00:00.000001', 1.50BD, X'00', ''),
        (-0D, false, DATE'2024-01-02', TIMESTAMP'2024-01-01 00:00:00.000002', 1.5BD, X'', ' '),
        (double('NaN'), NULL, NULL, NULL, NULL, NULL, NULL),
        (double('NaN'), true, DATE'2024-01-01', TIMESTAMP'2024-01-01 00:00:00.000001', 2BD, X'0000', 'NULL') AS t(a, b, c, d, e, f, g)""")
    got = profile.table_counts(df, ("db", "s", "t"), list(df.columns) + ["absent"]).collect()
    expected = df.selectExpr(*[f"count(DISTINCT {c})" for c in df.columns]).collect()[0]
    assert [r["distinct_values"] for r in got] == [*expected, None]
    assert {r["total_rows"] for r in got} == {4}
    assert [r["total_rows"] for r in profile.table_counts(df, ("db", "s", "t"), ["absent"]).collect()] == [4]


def test_conform_profile_reads_integers_only(spark):
    raw = spark.createDataFrame(
        [("d", "s", "t", "c", "1", " 5000", "4999"), ("d", "s", "t", "e", "1", "", "n/a"),
         ("d", "s", "t", "f", "0", "60000", "4487.5"), ("d", "s", "t", "g", "+1", "-3 ", None)],
        "database string, schema string, table string, column string, pk_flag string, row_count string, distinct_count string",
    )
    got = [tuple(r)[4:] for r in profile.conform_profile(raw, T0).collect()]
    ts = T0.replace(tzinfo=None)
    assert got == [(1, 5000, 4999, ts), (1, None, None, ts), (0, 60000, None, ts), (1, -3, None, ts)]


def test_approx_profile_within_tolerance(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).alias("AId"), F.lit(None).cast("bigint").alias("BId"))
    keys = _keys(spark, [("db", "s", "t", "AId", 0), ("db", "s", "t", "BId", 0)])
    got = {r["column_name"]: r["distinct_estimate"] for r in
           profile.approx_profile(keys, FrameSource({("db", "s", "t"): df})).collect()}
    assert abs(got["AId"] - 7919) / 7919 < 0.05
    assert got["BId"] == 0.0


def test_approx_profile_does_not_depend_on_row_order(spark):
    base = spark.range(0, 30000).select((F.col("id") * 7919 % 100003).alias("AId"))
    keys = _keys(spark, [("db", "s", "t", "AId", 0)])

    def estimate(df):
        return profile.approx_profile(keys, FrameSource({("db", "s", "t"): df})).collect()[0]["distinct_estimate"]

    first = estimate(base)
    assert estimate(base.orderBy(F.rand(1)).repartition(11)) == first
    assert estimate(base.coalesce(1).orderBy(F.desc("AId"))) == first
    assert abs(first - 30000) / 30000 < 0.05


def test_many_tables_are_counted_side_by_side(spark):
    frames = {("db", "s", f"t{i}"): spark.range(0, 10 + i).selectExpr(f"id % {i + 2} AS AId") for i in range(12)}
    cols = [("db", "s", f"t{i}", "AId") for i in range(12)]
    counts = profile.profile_counts(spark, FrameSource(frames), cols)
    assert sorted(map(tuple, counts.collect())) == sorted(("db", "s", f"t{i}", "AId", 10 + i, i + 2) for i in range(12))


def test_an_error_that_no_sketch_reaches_is_refused(spark):
    with pytest.raises(ValueError, match="count exactly"):
        profile.table_estimates(spark.range(3), ("db", "s", "t"), ["id"], 1e-5)


def test_catalog_source_opens_registered_tables(spark):
    from keyscout.sources.tables import CatalogSource

    spark.range(3).selectExpr("id AS XId").createOrReplaceGlobalTempView("keyscout_x")
    source = CatalogSource(spark)
    assert source.open("db", "global_temp", "keyscout_x").count() == 3
    assert source.open("db", "global_temp", "missing_table") is None


def test_profile_changes(spark):
    from keyscout.schemas import PROFILE

    t1 = datetime(2025, 7, 1, tzinfo=timezone.utc)
    before = spark.createDataFrame([("d", "s", "t", "AId", 1, 5, 5, t1), ("d", "s", "t", "BId", 0, 5, None, t1),
                                    ("d", "s", "t", "GoneId", 0, 5, 1, t1)], PROFILE)
    after = spark.createDataFrame([("d", "s", "t", "AId", 1, 5, 5, T0), ("d", "s", "t", "BId", 0, 5, 2, T0),
                                   ("d", "s", "t", "NewId", 0, 6, 6, T0)], PROFILE)
    got = {r["column_name"]: (r["change"], r["old_distinct_values"], r["new_distinct_values"])
           for r in profile.profile_changes(before, after).collect()}
    assert got == {"BId": ("changed", None, 2), "GoneId": ("removed", 1, None), "NewId": ("inserted", None, 6)}


def test_isolated_counting_survives_a_failing_scan(spark):
    good = spark.range(0, 10).selectExpr("id % 3 AS AId")
    bad = spark.range(0, 10).selectExpr("CASE WHEN id = 7 THEN raise_error('corrupt block') ELSE id END AS BId")
    source = FrameSource({("db", "s", "good"): good, ("db", "s", "bad"): bad})
    keys = _keys(spark, [("db", "s", "good", "AId", 0), ("db", "s", "bad", "BId", 0)])
    got = {r["column_name"]: (r["total_rows"], r["distinct_values"])
           for r in profile.profile_keys(keys, source, T0).collect()}
    assert got == {"AId": (10, 3), "BId": (None, None)}


def test_damaged_and_bracketed_tables_are_not_misread(spark, scratch):
    from keyscout.sources.tables import FolderSource

    spark.range(3).write.parquet(f"{scratch}/a1.parquet")
    spark.range(5).write.parquet(f"{scratch}/b[2].parquet")
    # A made-up damaged file.
    spark.createDataFrame([("not a table",)], "value string").coalesce(1).write.text(f"{scratch}/bad.parquet")
    source = FolderSource(spark, scratch, "shop")
    assert source.open("shop", "core", "a[12]") is None and source.open("shop", "core", "bad") is None
    assert source.open("shop", "core", "b[2]").count() == 5


def test_counts_reject_a_trailing_line_break(spark):
    from keyscout.operators.profile import _text_to_long

    rows = spark.createDataFrame([("5\n",), (" 5 ",)], "n string").select(_text_to_long("n").alias("n")).collect()
    assert [r.n for r in rows] == [None, 5]
