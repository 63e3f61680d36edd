"""Rows that others need, on small invented tables, against a plain breadth-first search."""

import random
from collections import Counter

import pytest

from keyscout.operators.linked_rows import needed_rows, row_references
from keyscout.plans import subset
from keyscout.plans.store import TableStore

TARGETS = {"TripId": "trip", "PriorTripId": "trip", "VanId": "van", "LeadVanId": "van", "LastTripId": "trip"}


def _search(start, tables):
    """Least distances by plain breadth-first search; ``tables`` maps a name to rows by id."""
    found, edge, distance = {}, [("trip", i) for i in start], 0
    while edge:
        distance += 1
        new = {row for row in edge if row[1] in tables[row[0]] and row not in found}
        found |= dict.fromkeys(new, distance)
        edge = [next_row for table, i in new for next_row in tables[table][i] if next_row[1] is not None]
    return found


def _needed(spark, trips, vans, start):
    tables = {"trip": spark.createDataFrame(trips, "TripId long, PriorTripId long, VanId long, distance string"),
              "van": spark.createDataFrame(vans, "VanId long, LeadVanId long, LastTripId long")}
    rows = needed_rows(spark.createDataFrame([(i, "x") for i in start], "TripId long, fresh string"), row_references(tables, TARGETS), TARGETS).collect()
    assert len(rows) == len({r[:2] for r in rows})
    expected = _search([i for i in start if i is not None], {
        "trip": {i: [("trip", prior), ("van", van)] for i, prior, van, _ in trips},
        "van": {i: [("van", lead), ("trip", last)] for i, lead, last in vans}})
    assert {r[:2]: r.distance for r in rows} == expected
    return expected


def test_chains_circles_and_lost_ids(spark):
    # Trips 1 to 40 form a chain whose end leads back to trip 20; trip 99 has no row.
    trips = [(i, i + 1 if i < 40 else 20, 7 if i == 40 else None, "d") for i in range(1, 41)] + [(50, 50, 99, None), (51, 99, None, "")]
    vans = [(7, 8, 51), (8, 7, None), (9, 9, 9)]
    found = _needed(spark, trips, vans, [1, 1, 50, None, 99])
    assert found["trip", 40] == 40 and found["van", 8] == 42 and found["trip", 51] == 42 and ("van", 9) not in found
    assert _needed(spark, trips, vans, []) == {}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_references(spark, seed):
    draw = random.Random(seed)

    def some_id():
        return draw.choice([None, *range(34)])

    trips = [(i, some_id(), some_id() if i % 3 else None, None) for i in range(30)]
    vans = [(i, some_id(), some_id() if i % 4 == 0 else None) for i in range(30)]
    _needed(spark, trips, vans, [0, 1])


def test_every_reference_in_the_copy_resolves(spark, sf_small, scratch):
    store = TableStore(spark, scratch)
    needed = subset.extract_linked_subset_into(spark, sf_small, store)
    names = [*dict.fromkeys(subset.REFERENCES.values()), "order_event"]
    full = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in names}
    copy = {name: store.read(name) for name in names}
    held = {name: ({r[0] for r in full[name].collect()}, {r[0] for r in copy[name].collect()}) for name in names}
    assert Counter(r.table_name for r in needed.collect()) == {name: len(held[name][1]) for name in names[:-1] if held[name][1]}
    for name, df in copy.items():
        assert df.schema == full[name].schema and 0 < df.count() and df.exceptAll(full[name]).isEmpty()
        for column in set(df.columns) & set(subset.REFERENCES):
            there, copied = held[subset.REFERENCES[column]]
            assert {r[0] for r in df.select(column).collect()} & there <= copied
    assert copy["order_event"].count() == full["order_event"].filter("IngestedAt >= timestamp'2026-06-01 00:00:00Z'").count()
