from keyscout.operators import catalog
from keyscout.schemas import CATALOG, PRIMARY_KEYS, WORKLIST


def _catalog(spark, rows):
    return spark.createDataFrame([(d, s, t, c, i + 1, "int") for i, (d, s, t, c) in enumerate(rows)], CATALOG)


def test_key_suffix_any_case(spark):
    cols = ["AccountId", "UUID", "IsValid", "Id", "Identity", "Code", "HiredAt", "Name\n", "idx"]
    cat = _catalog(spark, [("db", "s", "t", c) for c in cols])
    got = {r["column_name"] for r in catalog.select_key_columns(cat).collect()}
    assert got == {"AccountId", "UUID", "IsValid", "Id"}


def test_worklist_match_ignores_case_and_trailing_spaces(spark):
    cat = _catalog(spark, [("shop", "core", "PlanType", "PlanTypeId"), ("shop", "core", "Other", "OtherId")])
    wl = spark.createDataFrame(
        [("shop", "core", "plantype"), ("SHOP", "core ", "PlanType  "), ("shop", "core", "PlanType"), ("shop", "core", "missing")],
        WORKLIST,
    )
    got = [tuple(r)[:4] for r in catalog.restrict_to_worklist(cat, wl).collect()]
    assert got == [("shop", "core", "PlanType", "PlanTypeId")]


def test_flag_composite_and_unsuffixed_keys(spark):
    cat = _catalog(spark, [("db", "s", "Link", "AId"), ("db", "s", "Link", "BId"), ("db", "s", "Link", "NoteId"),
                           ("db", "s", "Code", "Code")])
    pks = spark.createDataFrame([("db", "s", "Link", "AId", 1), ("db", "s", "Link", "BId", 2), ("db", "s", "Code", "Code", 1)],
                                PRIMARY_KEYS)
    wl = spark.createDataFrame([("db", "s", "Link"), ("db", "s", "Code")], WORKLIST)
    got = {r["column_name"]: r["is_pk"] for r in catalog.key_catalog(cat, wl, pks).collect()}
    assert got == {"AId": 1, "BId": 1, "NoteId": 0}
    members = catalog.primary_key_catalog(cat, pks.withColumn("constraint_name", pks.table_name)).collect()
    assert [r["column_name"] for r in members] == ["Code", "AId", "BId"]


def test_union_catalogs_keeps_repeats_sorted(spark):
    a = spark.createDataFrame([("b", "s", "t", "x", 0), ("a", "s", "t", "x", 1)], "database_name string, schema_name string, table_name string, column_name string, is_pk bigint")
    got = [tuple(r) for r in catalog.union_catalogs([a, a]).collect()]
    assert got == [("a", "s", "t", "x", 1)] * 2 + [("b", "s", "t", "x", 0)] * 2
