from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructField, StringType, LongType

from keyscout.plans import store as st
from keyscout.schemas import PROFILE
from keyscout.sources.tsv import snapshot_tsv

OLD = datetime(2025, 7, 1, tzinfo=timezone.utc)
NEW = datetime(2026, 7, 2, tzinfo=timezone.utc)
DDL = "k bigint, a bigint, b string, load_ts timestamp"


def test_upsert_rules(spark, scratch):
    target = spark.createDataFrame([(1, 1, "x", OLD), (2, 1, "x", OLD), (3, None, "x", OLD), (5, 1, "x", OLD)], DDL)
    source = spark.createDataFrame([(1, 1, "x", NEW), (2, 2, "x", NEW), (3, 7, "x", NEW), (4, 1, "y", NEW)], DDL)
    store = st.TableStore(spark, scratch)
    store.write("t", target)
    merged = st.merge_into(store, "t", source, ["k"], ["a", "b"])
    got = {r["k"]: (r["a"], r["load_ts"]) for r in merged.collect()}
    old, new = OLD.replace(tzinfo=None), NEW.replace(tzinfo=None)
    assert got == {1: (1, old), 2: (2, new), 3: (7, new), 4: (1, new), 5: (1, old)}
    again = st.merge_into(store, "t", source, ["k"], ["a", "b"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_repeated_source_key_fails(spark, scratch):
    target = spark.createDataFrame([(1, 1, "x", OLD)], DDL)
    source = spark.createDataFrame([(2, 1, "x", NEW), (2, 3, "x", NEW), (3, 1, "x", NEW)], DDL)
    store = st.TableStore(spark, scratch)
    store.write("t", target)
    with pytest.raises(st.DuplicateKeyError, match='"k":2'):
        st.merge_into(store, "t", source, ["k"], ["a"])
    assert [tuple(r)[:2] for r in store.read("t").collect()] == [(1, 1)]
    with pytest.raises(Exception, match="repeats key"):
        st.upsert_changed(target, source, ["k"], ["a"]).collect()


def test_versions_keep_old_content_until_complete(spark, scratch):
    store = st.TableStore(spark, scratch)
    assert not store.exists("t")
    empty = st.ensure_table(store, "t", PROFILE)
    assert empty.count() == 0 and empty.schema == PROFILE
    rows = [("d", "s", "t", "c", 1, 2, 2, OLD)]
    st.append_rows(store, "t", spark.createDataFrame(rows, PROFILE))
    st.ensure_table(store, "t", PROFILE)
    assert store.read("t").count() == 1
    failing = spark.createDataFrame([("x",)], "v string").selectExpr("raise_error(v) AS v")
    with pytest.raises(Exception):
        store.write("t", failing)
    assert store.read("t").count() == 1
    assert st.drop_tables(store, ["t", "never"]) == {"t": True, "never": False}
    assert not store.exists("t")


def test_ensure_columns_idempotent(spark, scratch):
    store = st.TableStore(spark, scratch)
    store.write("e", spark.createDataFrame([(1, "a")], "k bigint, a string"))
    fields = [StructField("a", LongType()), StructField("z", StringType())]
    once = st.ensure_columns(store, "e", fields)
    twice = st.ensure_columns(store, "e", fields)
    assert once.columns == twice.columns == ["k", "a", "z"]
    assert [tuple(r) for r in twice.collect()] == [(1, "a", None)]
    assert dict(twice.dtypes)["a"] == "string"


def test_tsv_round_trip(spark, scratch):
    rows = [("d", "s", "t\tab", 'quo"te', 1, None, 3, OLD), ("d", "s,x", "", "c", None, 2, None, None),
            ("back\\slash", "line\nbreak", " pad ", '"', 0, 0, 0, NEW)]
    df = spark.createDataFrame(rows, PROFILE)
    back = snapshot_tsv(df, scratch + "/p.tsv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(scratch.replace("file:", "") + "/p.tsv/part-*")))
    assert "2025-07-01 00:00:00.000000 UTC" in text and '"t\tab"' in text and '"s,x"' in text
    assert text.splitlines()[0] == "\t".join(PROFILE.fieldNames())
    assert text.count("database_name\t") == 1


def test_write_after_one_from_a_clock_ahead(spark, scratch, monkeypatch):
    now = st.time.time_ns()
    monkeypatch.setattr(st.time, "time_ns", lambda: now + 3600 * 10**9)
    st.TableStore(spark, scratch).write("t", spark.range(1))
    monkeypatch.setattr(st.time, "time_ns", lambda: now)
    later = st.TableStore(spark, scratch)
    later.write("t", spark.range(2))
    assert later.read("t").count() == 2


def test_repeated_key_fails_whichever_columns_are_read(spark):
    target = spark.createDataFrame([(1, 1, "x", OLD)], DDL)
    source = spark.createDataFrame([(2, 1, "x", NEW), (2, 3, "x", NEW)], DDL)
    merged = st.upsert_changed(target, source, ["k"], ["a"])
    for read in (merged.count, merged.select("a").collect):
        with pytest.raises(Exception, match="repeats key"):
            read()


def test_only_replaced_versions_of_this_run_are_freed(spark, scratch):
    from keyscout.plans.store import TableStore, free_old_versions

    TableStore(spark, scratch).write("a", spark.range(1))
    store = TableStore(spark, scratch)
    for n in (2, 3, 4, 5):
        store.write("a", spark.range(n))
    store.write("b", spark.range(2))
    store.drop("b")
    before = store.read("a")
    store.write("a", spark.range(6))
    assert free_old_versions(store) == [("a", 6, 3), ("b", 2, 1)]
    assert (before.count(), store.read("a").count(), store.exists("b")) == (5, 6, False)
