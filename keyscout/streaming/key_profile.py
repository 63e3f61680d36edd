"""A key profile kept current while rows arrive, with Structured Streaming.

Every arriving row is turned into one ``(column_name, value)`` pair per key column, and a stateful
streaming aggregation keeps, for each pair, the first and the last micro-batch that held it. The
state holds one small entry per distinct value, which is exactly what an exact distinct count needs,
and it is checkpointed with the stream, so a restart resumes from the last committed batch without
counting a row twice or missing one. There is no watermark: late rows count like any other and
nothing is dropped.

Each micro-batch writes one row per key column, with the rows read so far and the number of values
that no earlier batch held, to a new folder ``<updates>/batch_id=<n>/attempt=<id>``; nothing is ever
overwritten or deleted. A batch that is retried after a failure writes the same numbers again, and
the reader takes each batch once (exactly-once results). Reading the current profile thus costs a
few rows per batch, however many values there are.

Values are compared as text, which is exact for integers, strings, booleans and time stamps.
For very large state, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyscout.functions.text import quote_column, sql_string


def key_value_pairs(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """One ``(column_name, value)`` row per key column of each input row, NULL values included,
    and one without a column name, which counts the row itself."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), quote_column(c).cast("string").alias("value"))
        for c in key_columns
    ]
    row = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"))
    return stream.select(F.explode(F.array(row, *pairs)).alias("_p")).select("_p.column_name", "_p.value")


def start_key_profile(stream: DataFrame, key_columns: list[str], updates_path: str, checkpoint_path: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stateful counting query. ``available_now`` processes everything present and stops."""
    # Within a micro-batch the current time is one fixed value, also when the batch is retried.
    seen = key_value_pairs(stream, key_columns).withColumn("_at", F.current_timestamp())
    counts = seen.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("_at").alias("first_at"), F.max("_at").alias("last_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = [f"count_if(column_name = {sql_string(c)} AND value IS NOT NULL AND first_at = last_at) AS _d{i}"
               for i, c in enumerate(key_columns)]
        rows = [f"struct({sql_string(c)} AS column_name, _rows AS total_rows, _d{i} AS new_values)" for i, c in enumerate(key_columns)]
        found = batch.selectExpr("max(n) FILTER (WHERE column_name IS NULL) AS _rows", *new)
        attempt = uuid.uuid4().hex[:12]
        found.selectExpr(f"inline(array({', '.join(rows)}))").write.mode("errorifexists").parquet(
            f"{updates_path}/batch_id={batch_id}/attempt={attempt}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_key_profile(spark: SparkSession, updates_path: str) -> DataFrame:
    """The profile as of the last committed batch: per column, rows read and distinct values."""
    updates = spark.read.parquet(updates_path)
    # Attempts of one batch hold the same numbers.
    batches = updates.groupBy("column_name", "batch_id").agg(F.max("total_rows").alias("total_rows"), F.max("new_values").alias("new_values"))
    return batches.groupBy("column_name").agg(
        F.max("total_rows").alias("total_rows"),
        F.sum("new_values").alias("distinct_values"),
    )


def file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream, optionally only those whose name matches
    ``file_glob``; the schema is taken from the files present."""
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(batch_reader.parquet(folder).schema).parquet(folder)
