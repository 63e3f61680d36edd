from pyspark.sql import functions as F

from keyscout.plans import jobs
from keyscout.streaming.key_profile import current_key_profile, file_stream, start_key_profile


def test_stream_profile_resumes_without_double_counting(spark, scratch, sf_small):
    events = spark.read.parquet(f"{sf_small}/order_event.parquet")
    keys = [c for c in events.columns if c.lower().endswith("id")]
    inbox = f"{scratch}/inbox"

    def run():
        query = start_key_profile(file_stream(spark, f"{inbox}/*"), keys, f"{scratch}/updates", f"{scratch}/cp")
        query.awaitTermination()

    events.filter(F.col("OrderEventId") % 2 == 0).write.parquet(f"{inbox}/part1")
    run()
    events.filter(F.col("OrderEventId") % 2 == 1).write.parquet(f"{inbox}/part2")
    run()
    run()
    got = {r["column_name"]: (r["total_rows"], r["distinct_values"])
           for r in current_key_profile(spark, f"{scratch}/updates").collect()}
    total = events.count()
    expected = {c: (total, events.select(c).dropna().distinct().count()) for c in keys}
    assert got == expected
    # Each batch leaves one row per key column, whatever it read.
    written = spark.read.parquet(f"{scratch}/updates").groupBy("batch_id").count().collect()
    assert len(written) >= 2 and {r["count"] for r in written} == {len(keys)}


def test_event_table_as_a_folder_of_files(spark, scratch, sf_small):
    events = spark.read.parquet(f"{sf_small}/order_event.parquet")
    events.repartition(3).write.parquet(f"{scratch}/order_event.parquet")
    assert sorted(jobs.profile_event_stream(spark, scratch).collect()) == sorted(jobs.profile_event_stream(spark, sf_small).collect())
