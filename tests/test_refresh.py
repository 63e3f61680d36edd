"""A profile refreshed file by file against counts over all rows."""

import random

import pytest

from keyscout.plans import refresh
from keyscout.plans.store import TableStore


def test_files_count_once_and_add_up(spark, scratch, monkeypatch):
    draw, store = random.Random(6), TableStore(spark, scratch)
    files = {f"f{i}": [(draw.choice([None, *range(9 + 3 * i)]), draw.choice(["a", "A", "", None, f"x{i}"]), None) for _ in range(12)] for i in range(3)}
    files["empty"] = []
    shape = "Id long, DeviceUUID string, NoneId long"
    for name, rows in files.items():
        if name == "f2":
            # An update that stops before its log is written leaves nothing that counts.
            with monkeypatch.context() as stopped:
                stopped.setattr(refresh, "append_rows", lambda *args: (_ for _ in ()).throw(InterruptedError()))
                with pytest.raises(InterruptedError):
                    refresh.add_file(store, "t", name, spark.createDataFrame(rows, shape), ["Id", "DeviceUUID", "NoneId"])
        assert refresh.add_file(store, "t", name, spark.createDataFrame(rows, shape), ["Id", "DeviceUUID", "NoneId"])
        assert not refresh.add_file(store, "t", name, spark.createDataFrame(rows, shape), ["Id", "DeviceUUID", "NoneId"])
    found = {r.column_name: tuple(r[2:]) for r in refresh.refreshed_profile(store, "t", ["f0"]).collect()}
    for place, column in enumerate(["Id", "DeviceUUID", "NoneId"]):
        values = {name: {r[place] for r in rows} - {None} for name, rows in files.items()}
        everything = set().union(*values.values())
        assert found[column] == (36, len(everything), 24, len(everything - values["f0"]))
