"""Tab-separated snapshots of a stage, for exchange with people and other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from keyscout.functions.text import sql_identifier, sql_string

# Time stamps are written in UTC with microseconds and the zone name: 2026-07-02 00:00:00.000000 UTC
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ZONE_SUFFIX = " UTC"

_OPTIONS = {
    "sep": "\t",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}
# An empty string is written as "" so that it differs from NULL (an empty field). On reading, the
# parser reports a quoted empty field with this marker, which is turned back into "".
# Line breaks inside quoted fields are allowed, so files are read whole (multiLine).
_EMPTY_MARK = "\u0000"


def _session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def _from_utc_text(col: Column, zone: str) -> Column:
    wall = F.to_timestamp_ntz(F.regexp_replace(col, ZONE_SUFFIX + "$", ""), F.lit(WALL_CLOCK_FORMAT))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), wall).cast("timestamp")


def _quoted(text: str) -> str:
    """SQL text of a field: NULL as an empty field; an empty string, or a value holding a tab,
    quote, comma or line break, double-quoted with inner quotes doubled; anything else as is."""
    return (f"CASE WHEN {text} IS NULL THEN '' "
            f"WHEN {text} = '' OR {text} RLIKE '[\\t\",\\r\\n]' "
            f"THEN concat('\"', replace({text}, '\"', '\"\"'), '\"') ELSE {text} END")


def _header_field(name: str) -> str:
    if name == "" or any(ch in name for ch in '\t",\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text: one header line, then one line per row.

    A NULL is an empty field and an empty string is written as ``""``; a field holding a tab,
    quote, comma or line break is double-quoted, with inner quotes doubled. Time stamps are
    written in UTC. Each line is formatted by one SQL expression on the executors and written with
    the text writer; the header is a one-row relation placed in front, so the folder's first file
    starts with it and the files, read in order, form one table.
    """
    spark = df.sparkSession
    zone = _session_zone(spark)
    fields = []
    for f in df.schema.fields:
        ref = sql_identifier(f.name)
        if isinstance(f.dataType, TimestampType):
            text = (f"concat(date_format(convert_timezone({sql_string(zone)}, 'UTC', CAST({ref} AS TIMESTAMP_NTZ)), "
                    f"{sql_string(WALL_CLOCK_FORMAT)}), {sql_string(ZONE_SUFFIX)})")
        elif isinstance(f.dataType, StringType):
            text = ref
        else:
            text = f"CAST({ref} AS STRING)"
        fields.append(_quoted(text))
    header = spark.createDataFrame([("\t".join(_header_field(f.name) for f in df.schema.fields),)], "line string")
    body = df.selectExpr(f"concat_ws('\\t', {', '.join(fields)}) AS line")
    header.unionByName(body).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a tab-separated snapshot back with its declared schema."""
    zone = _session_zone(spark)
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.options(**_OPTIONS).option("header", "false").option("emptyValue", _EMPTY_MARK)
           .option("multiLine", "true").option("mode", "FAILFAST").schema(as_text).csv(path))
    is_header = " AND ".join(f"{sql_identifier(f.name)} <=> {sql_string(f.name)}" for f in schema.fields)
    body = raw.filter(f"NOT ({is_header})")

    def restore(f: StructField) -> Column:
        col = F.col(sql_identifier(f.name))
        if isinstance(f.dataType, TimestampType):
            return _from_utc_text(col, zone).alias(f.name)
        if isinstance(f.dataType, StringType):
            return F.when(col == _EMPTY_MARK, F.lit("")).otherwise(col).alias(f.name)
        return col.cast(f.dataType).alias(f.name)

    return body.select(*[restore(f) for f in schema.fields])


def snapshot_tsv(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to ``path`` and return the snapshot read back with ``df``'s schema."""
    write_tsv(df, path)
    return read_tsv(df.sparkSession, path, df.schema)
