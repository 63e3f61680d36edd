import pytest

from keyscout.cli import main
from keyscout.plans import discovery
from keyscout.plans.store import TableStore
from keyscout.sources.tables import FolderSource


def test_discover_twice_keeps_one_profile_row_per_column(spark, sf_small, scratch, capsys):
    store = f"{scratch}/store"
    assert main(["discover", sf_small, "--store", store]) == 0
    assert main(["discover", sf_small, "--store", store]) == 0
    assert "published:" in capsys.readouterr().out
    prof = TableStore(spark, store).read(discovery.PROFILE_TABLE)
    assert prof.count() == prof.select(*prof.columns[:4]).distinct().count() > 0
    assert prof.select("load_ts").distinct().count() == 1
    assert main(["audit", sf_small, "--store", store, "--strict"]) == 0


def test_audit_of_a_stored_result_opens_no_source_table(spark, sf_small, scratch, capsys, monkeypatch):
    store = f"{scratch}/store"
    assert main(["audit", sf_small, "--store", store]) == 0
    first = capsys.readouterr().out
    monkeypatch.setattr(FolderSource, "open", lambda *args: pytest.fail("a source table was opened"))
    assert main(["audit", sf_small, "--store", store]) == 0
    assert capsys.readouterr().out == first != ""
