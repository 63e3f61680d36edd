"""Lookup columns and the mapping table, on small invented tables with results worked out by hand."""

from collections import Counter
from datetime import datetime, timezone

import pytest

from keyscout.operators import lookup_columns, mappings
from keyscout.operators.lookup_columns import Wish, add_lookup_columns
from keyscout.plans.store import TableStore
from keyscout.schemas import COLUMN_ID, PK_ID

NOW = datetime(2026, 7, 2, tzinfo=timezone.utc)
LINK = ", ".join(f"{c} string" for c in [*COLUMN_ID, *PK_ID]) + ", lookup_class string, total_rows_pk long"
MAPPED = ("database_fk string, schema_fk string, table_fk string, column_fk string, database_pk string, schema_pk string, table_pk string, "
          "pk_name_id string, pk_name string, row_count long, column_count long, columns_name string, data_to_add_into_pipeline string, created_at timestamp")


@pytest.mark.parametrize("small", [100, 0])
def test_lookup_columns_keep_every_row(spark, monkeypatch, small):
    monkeypatch.setattr(lookup_columns, "SMALL_LOOKUP_ROWS", small)
    monkeypatch.setattr(lookup_columns, "COMMON_SHARE", 4)  # an id in more than a quarter of the rows is common
    rows = [(1, 7, "x"), (1, 7, "x"), (2, 7, None), (3, 7, "y"), (4, None, "n"), (5, None, "n"), (6, 9, "z"), (7, 8, ""), (8, 42, "q")]
    trips = spark.createDataFrame(rows, "TripId long, `Van Id` long, found string")
    vans = spark.createDataFrame([(7, "Ö 7", 1), (8, "b", None), (9, None, 3), (9, "a", 2), (None, "no", 0)], "VanId long, Name string, key long")
    out = add_lookup_columns(trips, [Wish("Van Id", vans, "VanId", ("Name", "key")), Wish("TripId", vans, "VanId", ("Name",))])
    assert out.columns == ["TripId", "Van Id", "found", "Van Id_Name", "Van Id_key", "TripId_Name"]
    found = {7: ("Ö 7", 1), 8: ("b", None), 9: (None, 3)}
    own = {7: "Ö 7", 8: "b"}
    assert Counter(map(tuple, out.collect())) == Counter((*r, *found.get(r[1], (None, None)), own.get(r[0])) for r in rows)


def _edge(column, key, kind, rows=5):
    return "shop", "core", "van", column, "shop", "ref", key[:-2], key, kind, rows


def test_only_missing_links_are_added(spark):
    edges = spark.createDataFrame([_edge("DepotId", "DepotId", "STRONG"), _edge("TypeId", "TypeId", "CANDIDATE", 3), _edge("VanId", "VanId", "OTHER"),
                                   _edge("ZoneId", "ZoneId", "STRONG"), _edge("ZoneId", "ZoneId", "STRONG")], LINK)
    known = spark.createDataFrame([
        ("SHOP", "core", "Van", "depotid", "shop", "ref", "Depot", "DepotId", None, None, None, None, None, None),
        ("shop", None, "van", "TypeId", "shop", "ref", "Type", "TypeId", None, None, None, None, None, None)], MAPPED)
    keys = spark.createDataFrame([("shop", "ref", "Type", "TypeId", "PK_T", 1)], "database_name string, schema_name string, table_name string, column_name string, constraint_name string, key_ordinal long")
    catalog = spark.createDataFrame([("shop", "ref", "Type", "Code", 2), ("shop", "ref", "Type", "TypeId", 1)], "database_name string, schema_name string, table_name string, column_name string, ordinal_position long")
    added = mappings.missing_mappings(edges, known, keys, catalog, NOW)
    assert added.columns == known.columns
    assert sorted((r.column_fk, r.pk_name, r.row_count, r.column_count, r.columns_name, r.data_to_add_into_pipeline) for r in added.collect()) == [
        ("TypeId", "PK_T", 3, 2, "TypeId,Code", None), ("ZoneId", None, 5, None, None, None)]
    assert mappings.missing_mappings(edges, known.unionByName(added), keys, catalog, NOW).count() == 0


def test_keys_and_mappings_side_by_side(spark):
    edges = spark.createDataFrame([_edge("A", "AaId", "STRONG"), _edge("B", "BbId", "CANDIDATE"), _edge("C", "CcId", "OTHER"), _edge("D", "DdId", "OTHER"), _edge("A2", "AaId", "STRONG")], LINK)
    rows = [("Bb", "BbId", None), ("Bb", "BbId", ""), ("Cc", "CcId", " "), ("cc", "CcId", None)]
    known = spark.createDataFrame([(None,) * 4 + ("shop", "ref", t, k, None, None, None, None, wish, None) for t, k, wish in rows], MAPPED)
    found = mappings.reconcile_mappings(edges, known).collect()
    assert sorted(tuple(r[2:]) for r in found) == [
        ("Aa", "AaId", "STRONG", 0, 0, "UNMAPPED"), ("Bb", "BbId", "CANDIDATE", 2, 0, "NO_COLUMNS"),
        ("Cc", "CcId", "OTHER", 1, 1, "CONFIGURED"), ("cc", "CcId", None, 1, 0, "NO_COLUMNS")]


def test_only_outdated_facts_are_renewed(spark):
    old = datetime(2020, 1, 1)
    rows = [("Depot", "Code", 3, 1, "DepotId", "c", old), ("DEPOT", " ", 9, 2, "DepotId,Code", None, old), ("Type", None, None, 2, "TypeId,Code", "", None),
            ("Zone", "x", 1, 1, "ZoneId", "", old), ("Lost", "x", 1, None, None, "", old), (None, None, 1, 1, None, "", None)]
    known = spark.createDataFrame([("shop", "ref", *r) for r in rows + rows[:1]],
                                  "database_pk string, schema_pk string, table_pk string, data_to_add_into_pipeline string, row_count long, column_count long, "
                                  "columns_name string, today string, updated_at timestamp")
    catalog = spark.createDataFrame([("shop", "ref", t, c, n) for t, c, n in [
        ("Depot", "Code", 2), ("Depot", "DepotId", 1), ("Type", "Code", 2), ("Type", "TypeId", 1), ("Zone", "ZoneId", 1), ("zone", "ZoneId", 1), ("Depot", "Code", 2)]],
        "database_name string, schema_name string, table_name string, column_name string, ordinal_position long")
    counts = spark.createDataFrame([("shop", "ref", "Depot", 9), ("shop", "ref", "Zone", 5)], "database_name string, schema_name string, table_name string, total_rows long")
    renewed = mappings.refresh_mappings(known, catalog, counts, NOW)
    assert renewed.schema == known.schema
    found, before = Counter(renewed.collect()), Counter(known.collect())
    changed = found - before
    assert [(r.table_pk, r.data_to_add_into_pipeline, r.row_count, r.column_count, r.columns_name, r.today, n) for r, n in changed.items()] == [
        ("Depot", "Code", 9, 2, "DepotId,Code", "c", 2)]
    assert all(r.updated_at != old for r in changed) and sum((before - found).values()) == 2
    assert Counter(mappings.refresh_mappings(renewed, catalog, counts, datetime(2027, 1, 1)).collect()) == found
