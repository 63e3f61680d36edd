from keyscout.config import FIELD_ESTATE
from keyscout.operators import worklist
from keyscout.schemas import REGISTRY


def _registry(spark, rows):
    return spark.createDataFrame(rows, REGISTRY)


def test_json_scalars_only(spark):
    docs = [
        '{"database_name": "db", "schema_name": "s", "table_name": "t"}',
        '{"schema_name": "s"}',
        '{"database_name": null}',
        '{"database_name": {"a": 1}}',
        '{"database_name": [1]}',
        '{"database_name": ',
        "",
        None,
        '{"database_name": 5}',
        '{"database_name": true}',
        '{"table_name": "t", "database_name": " db ", "extra": {"x": 1}}',
    ]
    df = _registry(spark, [("sqlserver", "extraction", d, True) for d in docs])
    got = [r["database_name"] for r in worklist.extract_table_refs(df).collect()]
    assert got == ["db", None, None, None, None, None, None, None, "5", "true", " db "]


def test_filter_registry_enabled(spark):
    rows = [("sqlserver", "extraction", "{}", v) for v in (True, False, None)]
    rows += [("SQLServer", "extraction", "{}", True), ("sqlserver", None, "{}", True), (None, "extraction", "{}", True)]
    df = _registry(spark, rows)
    assert worklist.filter_registry(df, "sqlserver", "extraction").count() == 3
    kept = worklist.filter_registry(df, "sqlserver", "extraction", enabled_only=True).collect()
    assert [r["enabled"] for r in kept] == [True]


def test_strip_outer_whitespace_keeps_inner(spark):
    df = spark.createDataFrame(
        [(" a ", "\tb\n", "c "), ("x\ty", "\r\n s 　", "in ner")],
        "database_name string, schema_name string, table_name string",
    )
    once = worklist.normalize_refs(df)
    assert [tuple(r) for r in once.collect()] == [("a", "b", "c"), ("x\ty", "s", "in ner")]
    assert [tuple(r) for r in worklist.normalize_refs(once).collect()] == [tuple(r) for r in once.collect()]


def test_allow_list_is_case_sensitive(spark):
    df = spark.createDataFrame([("SHOP", "s", "t"), ("shop", "s", "t")], "database_name string, schema_name string, table_name string")
    assert [r[0] for r in worklist.allow_databases(df, ["shop"]).collect()] == ["shop"]


def test_incomplete_refs_dropped_empty_kept(spark):
    df = spark.createDataFrame(
        [("db", "s", None), ("db", "", "t"), (None, "s", "t"), ("db", " ", "t")],
        "database_name string, schema_name string, table_name string",
    )
    assert sorted(tuple(r) for r in worklist.drop_incomplete_refs(df).collect()) == [("db", "", "t"), ("db", " ", "t")]


def test_dedupe_refs_collapses_case(spark):
    df = spark.createDataFrame(
        [("db", "Maint", "site"), ("db", "maint", "SITE"), ("db", "maint", "site"), ("db", "maint", "site"), ("db", "ref", "x")],
        "database_name string, schema_name string, table_name string",
    )
    got = sorted(tuple(r) for r in worklist.dedupe_refs(df).collect())
    assert got == [("db", "Maint", "SITE"), ("db", "ref", "x")]


def test_extract_worklist_end_to_end(spark):
    rows = [
        ("sqlserver", "extraction", '{"database_name": "\\tshop\\n", "schema_name": " core", "table_name": "PlanType "}', True),
        ("sqlserver", "extraction", '{"database_name": "shop", "schema_name": "core", "table_name": "PlanType"}', False),
        ("sqlserver", "extraction", '{"database_name": "SHOP", "schema_name": "core", "table_name": "PlanType"}', True),
        ("sqlserver", "snapshot", '{"database_name": "shop", "schema_name": "core", "table_name": "Other"}', True),
        ("sqlserver", "extraction", '{"database_name": "shop", "schema_name": "core"}', True),
    ]
    config = FIELD_ESTATE.with_(allowed_databases=("shop",))
    got = [tuple(r) for r in worklist.extract_worklist(_registry(spark, rows), config).collect()]
    assert got == [("shop", "core", "PlanType")]
    empty = worklist.extract_worklist(spark.createDataFrame([], REGISTRY), config)
    assert empty.count() == 0 and empty.columns == ["database_name", "schema_name", "table_name"]


def test_json_scalar_on_event_properties(spark, sf_small):
    import duckdb

    from keyscout.functions.text import json_scalar

    path = f"{sf_small}/events.parquet"
    got = sorted((r[0], r[1]) for r in spark.read.parquet(path).select("event_id", json_scalar("props", "k")).collect())
    want = sorted(duckdb.sql(
        f"SELECT event_id, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props, '$.k') NOT IN "
        f"('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(props, '$.k') END END FROM read_parquet('{path}')"
    ).fetchall())
    assert got == want and any(v is not None for _, v in got)


def test_json_numbers_keep_their_spelling(spark):
    from keyscout.functions.text import json_scalar

    docs = {'{"k":5.50}': "5.50", '{"k": 1e3, "a":"\\"7, 8"}': "1e3", '{"a":"x 1.0 \\" \\\\","k":-1.0E+2}': "-1.0E+2", '{"k":"5.50 2"}': "5.50 2",
            '{"k":12}': "12", '{"k":-0}': "-0", '{"k":01}': None, '{"k":{"b":1.50}}': None, '{"k":false}': "false", '{"k":1.5': None,
            '{"k":2.50,"long":"' + "a 1, " * 20000 + '"}': "2.50"}
    table = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert {r[0]: r[1] for r in table.select("doc", json_scalar("doc", "k")).collect()} == docs
