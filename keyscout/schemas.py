"""Schemas of every relation the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, T = StringType(), LongType(), DoubleType(), BooleanType(), TimestampType()

TABLE_ID = ["database_name", "schema_name", "table_name"]
COLUMN_ID = TABLE_ID + ["column_name"]
PK_ID = [c + "_pk" for c in COLUMN_ID]
MAPPING_ID = ["database_pk", "schema_pk", "table_pk", "pk_name_id"]

REGISTRY = _schema(("source_type", S), ("table_type", S), ("source_config", S), ("enabled", B))
WORKLIST = _schema(*[(c, S) for c in TABLE_ID])
COLUMNS = _schema(*[(c, S) for c in COLUMN_ID])
CATALOG = _schema(*[(c, S) for c in COLUMN_ID], ("ordinal_position", L), ("data_type", S))
KEY_CATALOG = _schema(*[(c, S) for c in COLUMN_ID], ("is_pk", L))
PRIMARY_KEYS = _schema(*[(c, S) for c in COLUMN_ID], ("key_ordinal", L))

PROFILE = _schema(
    *[(c, S) for c in COLUMN_ID],
    ("is_pk", L),
    ("total_rows", L),
    ("distinct_values", L),
    ("load_ts", T),
)
PROFILE_COLUMNS = PROFILE.fieldNames()

EDGES = StructType(PROFILE.fields + [StructField(f.name + "_pk", f.dataType, True) for f in PROFILE.fields])
EDGE_COLUMNS = EDGES.fieldNames()

METRICS = _schema(
    ("pk_num_fk_columns", L),
    ("pk_size_class", S),
    ("pk_name_score", L),
    ("pk_avg_fk_ratio", D),
    ("pk_lookup_score", D),
)
METRIC_COLUMNS = METRICS.fieldNames()

SCORED_EDGES = StructType(EDGES.fields + METRICS.fields)
SCORED_EDGE_COLUMNS = SCORED_EDGES.fieldNames()

CLASSES = _schema(("is_lookup_flag", B), ("lookup_class", S))
CLASSIFIED_EDGES = StructType(SCORED_EDGES.fields + CLASSES.fields)
CLASSIFIED_EDGE_COLUMNS = CLASSIFIED_EDGES.fieldNames()

# Five metric columns and the two class columns, which a stored edges table may lack.
RESULT_EXTRA_FIELDS = METRICS.fields + CLASSES.fields

FINDINGS = _schema(*[(c, S) for c in COLUMN_ID], ("data_to_add_into_pipeline", S))
STRICT_FINDINGS = _schema(*[(c, S) for c in MAPPING_ID], ("data_to_add_into_pipeline", S))
