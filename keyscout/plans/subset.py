"""A small complete copy of an estate's recent events, for tests and trials."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.functions.text import quote_column as c
from keyscout.operators.linked_rows import needed_rows, row_references
from keyscout.plans import jobs
from keyscout.plans.store import TableStore, stage_table

#: The table that each id column of the estate refers to, by its first column.
REFERENCES = {
    "WorkOrderId": "work_order", "ParentWorkOrderId": "work_order",
    "SiteId": "site", "HomeSiteId": "site",
    "AssetId": "asset",
    "TechnicianId": "technician", "SupervisorTechnicianId": "technician",
    "OrderStatusTypeId": "order_status_type",
    "EventTypeId": "event_type",
}
RECENT = datetime(2026, 6, 1, tzinfo=timezone.utc)
NEEDED_TABLE = "needed_rows"


def extract_linked_subset_into(spark: SparkSession, data_dir: str, store: TableStore, since: datetime = RECENT) -> DataFrame:
    """Copies the events taken in from ``since`` on, and every row they need, to ``store``.

    The copied tables keep their names, columns and repeated rows. Returns ``table_name, row_id,
    distance`` of the rows needed; the events themselves are not listed.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

    tables = {name: table(name) for name in dict.fromkeys(REFERENCES.values())}
    events = stage_table(store, table(jobs.EVENT_TABLE).filter(F.col("IngestedAt") >= F.lit(since)), jobs.EVENT_TABLE)
    references = stage_table(store, row_references(tables, REFERENCES), "row_references")
    needed = stage_table(store, needed_rows(events, references, REFERENCES).distinct(), NEEDED_TABLE)
    store.discard_own_versions("row_references", keep_current=False)
    for name, df in tables.items():
        ids = needed.filter(F.col("table_name") == name).select(F.col("row_id").alias("needed_id"))
        store.write(name, df.join(ids, c(df.columns[0]) == F.col("needed_id"), "left_semi"))
    return needed


def extract_linked_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that recent events need, copied with them into tables of their own."""
    return extract_linked_subset_into(spark, data_dir, jobs.new_store(spark, "subset"))
