import pytest

from keyscout.operators import audit
from keyscout.schemas import CLASSIFIED_EDGES

MAPPING_DDL = ("database_pk string, schema_pk string, table_pk string, pk_name_id string, "
               "data_to_add_into_pipeline string")


def _edges(spark):
    """Edges made up for the test: two candidate edges of key db.s.T.TId, one strong edge of another key, one unmatched row."""
    def edge(table, column, pk_table, cls):
        pk = (("db", "s", pk_table, "TId" if pk_table == "T" else "UId", 1, 5, 5, None) if pk_table
              else (None,) * 8)
        return ("db", "s", table, column, 0, 5, 5, None) + pk + (2, "SMALL", 0, 1.0, 0.55, False, cls)
    rows = [edge("T", "TId", "T", "CANDIDATE"), edge("X", "TId", "T", "CANDIDATE"),
            edge("U", "UId", "U", "STRONG"), edge("Y", "ZId", None, "OTHER")]
    return spark.createDataFrame(rows, CLASSIFIED_EDGES)


CASES = {
    "absent": ([], 2, 1),
    "filled": ([("a",)], 0, 0),
    "null": ([(None,)], 2, 1),
    "empty": ([("",)], 0, 1),
    "filled_and_null": ([("a",), (None,)], 2, 1),
    "two_nulls": ([(None,), (None,)], 4, 2),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_audits_join_then_filter(spark, case):
    wishes, loose, strict = CASES[case]
    maps = spark.createDataFrame([("db", "s", "T", "TId", w) for (w,) in wishes] + [("db", "s", "U", "UId", None)],
                                 MAPPING_DDL)
    edges = _edges(spark)
    assert audit.audit_mappings(edges, maps).count() == loose
    assert audit.audit_mappings_strict(edges, maps).count() == strict


def test_blank_wish_counts_as_configured(spark):
    maps = spark.createDataFrame([("db", "s", "T", "TId", "  ")], MAPPING_DDL)
    assert audit.audit_mappings_strict(_edges(spark), maps).count() == 0


def test_alert_and_report(spark):
    maps = spark.createDataFrame([("db", "s", "T", "TId", None), ("db", "s", "T", "TId", "")], MAPPING_DDL)
    edges = _edges(spark)
    alert = audit.alert_summary(audit.audit_mappings(edges, maps)).collect()
    assert [r["message"] for r in alert] == ["LOOKUP_CANDIDATES_MISSING_DATA: db.s.T.TId, db.s.T.TId"]
    report = audit.findings_report(audit.audit_mappings_strict(edges, maps)).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in report] == [
        (1, audit.REPORT_HEADER), (2, "db | s | T | TId | "), (3, "db | s | T | TId | None")]


def test_no_findings_no_messages(spark):
    findings = spark.createDataFrame([], "database_name string, schema_name string, table_name string, column_name string, data_to_add_into_pipeline string")
    assert audit.alert_summary(findings).count() == 0
    strict = spark.createDataFrame([], MAPPING_DDL)
    assert audit.findings_report(strict).count() == 0


def test_report_numbering_is_global(spark):
    rows = [("db", "s", f"T{i:04d}", "TId", None) for i in range(300)]
    findings = spark.createDataFrame(rows, MAPPING_DDL).repartition(7)
    report = audit.findings_report(findings).collect()
    numbers = sorted(r["line_no"] for r in report)
    assert numbers == list(range(1, 302))
    by_no = {r["line_no"]: r["line"] for r in report}
    assert by_no[2].startswith("db | s | T0000") and by_no[301].startswith("db | s | T0299")
