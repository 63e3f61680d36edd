"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`keyscout.plans.jobs` return.

The statements run over the estate folder's tables registered as views under their file names.
They are written independently of the Spark code, as plain set-based SQL, so that tests can
compare the two. Source-table counts are spelled out per key column, because SQL cannot build
an aggregate per catalog row on its own.
"""

from __future__ import annotations

# White space at either end of a name (the Unicode White_Space characters).
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _scalar(key: str) -> str:
    return (
        f"CASE WHEN json_valid(source_config) THEN CASE WHEN json_type(source_config, '$.{key}') "
        f"NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(source_config, '$.{key}') END END"
    )


REFS_CTE = f"""refs AS (
  SELECT source_type, table_type, source_config, enabled,
         {_scalar('database_name')} AS database_name,
         {_scalar('schema_name')} AS schema_name,
         {_scalar('table_name')} AS table_name
  FROM extraction_registry
)"""

CLEAN_CTE = f"""clean AS (
  SELECT {_strip('database_name')} AS database_name, {_strip('schema_name')} AS schema_name,
         {_strip('table_name')} AS table_name, source_type, table_type, enabled
  FROM refs
  WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
)"""

def worklist_cte(enabled_only: bool = False) -> str:
    enabled = " AND enabled IS TRUE" if enabled_only else ""
    return f"""{REFS_CTE},
{CLEAN_CTE},
wl AS (
  SELECT DISTINCT database_name, schema_name, table_name FROM clean
  WHERE source_type = 'sqlserver' AND table_type = 'extraction'{enabled}
    AND database_name IN ('fieldops', 'fieldops_archive')
)"""


WORKLIST_CTE = worklist_cte()

KEY_SUFFIX = "regexp_matches(column_name, '[iI][dD]$')"

def key_catalog_cte(enabled_only: bool = False) -> str:
    return f"""{worklist_cte(enabled_only)},
listed AS (
  SELECT c.* FROM column_catalog c
  WHERE EXISTS (SELECT 1 FROM wl w
                WHERE lower(rtrim(w.database_name)) = lower(rtrim(c.database_name))
                  AND lower(rtrim(w.schema_name)) = lower(rtrim(c.schema_name))
                  AND lower(rtrim(w.table_name)) = lower(rtrim(c.table_name)))
),
kc AS (
  SELECT l.database_name, l.schema_name, l.table_name, l.column_name,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM key_constraints k
                                WHERE k.database_name = l.database_name AND k.schema_name = l.schema_name
                                  AND k.table_name = l.table_name AND k.column_name = l.column_name)
              THEN 1 ELSE 0 END AS BIGINT) AS is_pk
  FROM listed l WHERE {KEY_SUFFIX.replace('column_name', 'l.column_name')}
)"""


KEY_CATALOG_CTE = key_catalog_cte()

# Key columns of the estate's readable source tables, as named in their files.
SOURCE_KEY_COLUMNS = {
    "work_order": ["WorkOrderId", "SiteId", "AssetId", "TechnicianId", "OrderStatusTypeId",
                   "ParentWorkOrderId", "LegacyTierId", "IsValid"],
    "order_event": ["OrderEventId", "WorkOrderId", "EventTypeId", "TechnicianId", "DeviceUUID", "SourceSystemId"],
    "asset": ["AssetId", "SiteId", "AssetClassId", "ManufacturerId"],
    "site": ["SiteId", "CountryId", "SiteTypeId"],
    "technician": ["TechnicianId", "HomeSiteId", "SupervisorTechnicianId"],
    "technician_skill": ["TechnicianId", "SkillCategoryId"],
    "order_status_type": ["OrderStatusTypeId"],
    "event_type": ["EventTypeId"],
}


def counts_cte(tables: dict[str, list[str]], name: str = "cnt") -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
        f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values FROM {t}"
        for t, cols in tables.items() for c in cols
    ]
    return f"{name} AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


def profile_cte(enabled_only: bool = False) -> str:
    return f"""{key_catalog_cte(enabled_only)},
{counts_cte(SOURCE_KEY_COLUMNS)},
prof AS (
  SELECT kc.database_name, kc.schema_name, kc.table_name, kc.column_name, kc.is_pk,
         cnt.total_rows, cnt.distinct_values
  FROM kc LEFT JOIN cnt
    ON kc.database_name = 'fieldops' AND kc.table_name = cnt.table_name AND kc.column_name = cnt.column_name
)"""


PROFILE_CTE = profile_cte()


def edges_cte(same_schema: bool = True, name_expr: str = "{t}.column_name") -> str:
    schema = " AND p.schema_name = q.schema_name" if same_schema else ""
    left, right = name_expr.format(t="p"), name_expr.format(t="q")
    return f"""edges AS (
  SELECT p.database_name, p.schema_name, p.table_name, p.column_name, p.is_pk, p.total_rows, p.distinct_values,
         q.database_name AS database_name_pk, q.schema_name AS schema_name_pk, q.table_name AS table_name_pk,
         q.column_name AS column_name_pk, q.is_pk AS is_pk_pk, q.total_rows AS total_rows_pk,
         q.distinct_values AS distinct_values_pk
  FROM prof p LEFT JOIN prof q
    ON q.is_pk = 1 AND p.database_name = q.database_name{schema} AND {left} = {right}
)"""


STATS_CTE = """stats AS (
  SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk,
         max(total_rows_pk) AS total_rows_pk, max(distinct_values_pk) AS distinct_values_pk,
         CAST(count(DISTINCT (database_name, schema_name, table_name, column_name)) AS BIGINT) AS pk_num_fk_columns,
         avg(CASE WHEN distinct_values_pk <> 0 THEN CAST(distinct_values AS DOUBLE) / distinct_values_pk END)
           AS pk_avg_fk_ratio
  FROM edges WHERE column_name_pk IS NOT NULL
  GROUP BY database_name_pk, schema_name_pk, table_name_pk, column_name_pk
)"""

TABLE_NAME_HIT = "regexp_matches(table_name_pk, '(Type|Code|Status|Category|Class|Reason|Method|Terms)$')"
COLUMN_NAME_HIT = "regexp_matches(column_name_pk, '(TypeId|CodeId|StatusId)$')"


def scores_cte(name_hit: str = f"{TABLE_NAME_HIT} OR {COLUMN_NAME_HIT}") -> str:
    return f"""parts AS (
  SELECT s.*,
         CASE WHEN total_rows_pk IS NULL THEN 'UNKNOWN' WHEN total_rows_pk < 10000 THEN 'SMALL'
              WHEN total_rows_pk < 1000000 THEN 'MEDIUM' ELSE 'LARGE' END AS pk_size_class,
         CAST(CASE WHEN {name_hit} THEN 1 ELSE 0 END AS BIGINT) AS pk_name_score,
         CAST(CASE WHEN total_rows_pk IS NULL THEN 0.0 WHEN total_rows_pk < 10000 THEN 1.0
                   WHEN total_rows_pk < 100000 THEN 0.6 ELSE 0.0 END AS DOUBLE) AS s_size,
         least(CAST(1.0 AS DOUBLE), log10(CAST(1.0 AS DOUBLE) + pk_num_fk_columns)) AS s_refs,
         least(CAST(1.0 AS DOUBLE), coalesce(pk_avg_fk_ratio, CAST(0.0 AS DOUBLE))) AS s_ratio
  FROM stats s
),
scores AS (
  SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk, pk_num_fk_columns, pk_size_class,
         pk_name_score, pk_avg_fk_ratio,
         CAST(0.4 AS DOUBLE) * s_size + CAST(0.3 AS DOUBLE) * s_refs
           + CAST(0.2 AS DOUBLE) * CAST(pk_name_score AS DOUBLE) + CAST(0.1 AS DOUBLE) * s_ratio AS pk_lookup_score
  FROM parts
)"""


CLASSIFIED_CTE = """scored AS (
  SELECT e.*, s.pk_num_fk_columns, s.pk_size_class, s.pk_name_score, s.pk_avg_fk_ratio, s.pk_lookup_score
  FROM edges e LEFT JOIN scores s
    ON e.database_name_pk = s.database_name_pk AND e.schema_name_pk = s.schema_name_pk
   AND e.table_name_pk = s.table_name_pk AND e.column_name_pk = s.column_name_pk
),
classified AS (
  SELECT *,
         coalesce(elig AND pk_lookup_score >= 0.6, false) AS is_lookup_flag,
         CASE WHEN elig AND pk_lookup_score >= 0.75 THEN 'STRONG'
              WHEN elig AND pk_lookup_score >= 0.5 THEN 'CANDIDATE' ELSE 'OTHER' END AS lookup_class
  FROM (SELECT *, coalesce(is_pk_pk = 1 AND pk_num_fk_columns >= 1 AND pk_size_class IN ('SMALL', 'MEDIUM'), false)
                  AS elig FROM scored)
)"""


def _pipeline(same_schema: bool = True, enabled_only: bool = False) -> str:
    return (f"WITH {profile_cte(enabled_only)},\n{edges_cte(same_schema)},\n{STATS_CTE},\n{scores_cte()},\n"
            f"{CLASSIFIED_CTE}\n")


# ---------------------------------------------------------------- statements

FILTER_REGISTRY_SQL = """SELECT source_type, table_type, source_config, enabled FROM extraction_registry
WHERE source_type = 'sqlserver' AND table_type = 'extraction'"""

FILTER_REGISTRY_ENABLED_ONLY_SQL = FILTER_REGISTRY_SQL + " AND enabled IS TRUE"

EXTRACT_TABLE_REFS_SQL = f"WITH {REFS_CTE}\nSELECT source_config, database_name, schema_name, table_name FROM refs"

DROP_INCOMPLETE_REFS_SQL = (
    f"WITH {REFS_CTE}\nSELECT database_name, schema_name, table_name FROM refs\n"
    "WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL"
)

NORMALIZE_REFS_SQL = f"WITH {REFS_CTE},\n{CLEAN_CTE}\nSELECT database_name, schema_name, table_name FROM clean"

ALLOW_DATABASES_SQL = (
    f"WITH {REFS_CTE},\n{CLEAN_CTE}\nSELECT DISTINCT database_name, schema_name, table_name FROM clean\n"
    "WHERE database_name IN ('fieldops', 'fieldops_archive')"
)

DEDUPE_REFS_SQL = f"""WITH {REFS_CTE},
{CLEAN_CTE}
SELECT min(database_name) AS database_name, min(schema_name) AS schema_name,
       min(table_name) AS table_name
FROM clean WHERE source_type = 'sqlserver' AND table_type = 'extraction'
GROUP BY lower(database_name), lower(schema_name), lower(table_name)"""

EXTRACT_WORKLIST_SQL = f"WITH {WORKLIST_CTE}\nSELECT database_name, schema_name, table_name FROM wl"

SELECT_KEY_COLUMNS_SQL = (
    "SELECT database_name, schema_name, table_name, column_name FROM column_catalog WHERE " + KEY_SUFFIX
)

RESTRICT_TO_WORKLIST_SQL = f"WITH {KEY_CATALOG_CTE}\nSELECT * FROM listed"

FLAG_PRIMARY_KEYS_SQL = f"""SELECT c.database_name, c.schema_name, c.table_name, c.column_name,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM key_constraints k
                              WHERE k.database_name = c.database_name AND k.schema_name = c.schema_name
                                AND k.table_name = c.table_name AND k.column_name = c.column_name)
            THEN 1 ELSE 0 END AS BIGINT) AS is_pk
FROM column_catalog c WHERE {KEY_SUFFIX.replace('column_name', 'c.column_name')}"""

KEY_CATALOG_SQL = f"WITH {KEY_CATALOG_CTE}\nSELECT * FROM kc"

UNION_CATALOGS_SQL = f"WITH {KEY_CATALOG_CTE}\nSELECT * FROM kc ORDER BY database_name, schema_name, table_name, column_name"

PRIMARY_KEY_CATALOG_SQL = """SELECT k.database_name, k.schema_name, k.table_name, k.column_name, k.constraint_name,
       k.key_ordinal
FROM key_constraints k
WHERE EXISTS (SELECT 1 FROM column_catalog c WHERE c.database_name = k.database_name
              AND c.schema_name = k.schema_name AND c.table_name = k.table_name AND c.column_name = k.column_name)
ORDER BY k.database_name, k.schema_name, k.table_name, k.key_ordinal"""

CATALOG_PRIMARY_KEYS_SQL = """SELECT database_name, schema_name, table_name, column_name, key_ordinal
FROM key_constraints WHERE database_name = 'fieldops'"""

CATALOG_COLUMNS_SQL = """SELECT 'fieldops' AS database_name, 'files' AS schema_name, table_name, column_name,
       CAST(ordinal_position AS BIGINT) AS ordinal_position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN (SELECT DISTINCT table_name FROM column_catalog WHERE database_name = 'fieldops')"""

PREVIEW_ROWS_SQL = """SELECT database_name, schema_name, table_name, column_name, ordinal_position FROM column_catalog
ORDER BY database_name, schema_name, table_name, ordinal_position LIMIT 10"""

SCAN_TABLE_SQL = """SELECT database_pk, schema_pk, table_pk, pk_name_id, data_to_add_into_pipeline FROM lookup_mappings"""

SCAN_JDBC_SQL = "SELECT WorkOrderId, SiteId, OrderStatusTypeId, CreatedAt FROM work_order"

TABLE_ROW_COUNTS_SQL = """SELECT DISTINCT c.database_name, c.schema_name, c.table_name, t.total_rows
FROM column_catalog c JOIN (
  SELECT 'work_order' AS table_name, count(*) AS total_rows FROM work_order
  UNION ALL SELECT 'order_event', count(*) FROM order_event
  UNION ALL SELECT 'asset', count(*) FROM asset
  UNION ALL SELECT 'site', count(*) FROM site
  UNION ALL SELECT 'technician', count(*) FROM technician
  UNION ALL SELECT 'technician_skill', count(*) FROM technician_skill
  UNION ALL SELECT 'order_status_type', count(*) FROM order_status_type
  UNION ALL SELECT 'event_type', count(*) FROM event_type
) t ON c.table_name = t.table_name WHERE c.database_name = 'fieldops'"""

COLUMN_DISTINCT_COUNTS_SQL = f"""WITH {counts_cte(SOURCE_KEY_COLUMNS)}
SELECT c.database_name, c.schema_name, c.table_name, c.column_name, cnt.distinct_values
FROM column_catalog c JOIN cnt ON c.table_name = cnt.table_name AND c.column_name = cnt.column_name
WHERE c.database_name = 'fieldops'"""

ATTACH_COUNTS_SQL = f"WITH {PROFILE_CTE}\nSELECT * FROM prof"


KEY_REFERENCE_STATS_SQL = f"WITH {PROFILE_CTE},\n{edges_cte()},\n{STATS_CTE}\nSELECT * FROM stats"

LOOKUP_SCORES_SQL = f"WITH {PROFILE_CTE},\n{edges_cte()},\n{STATS_CTE},\n{scores_cte()}\nSELECT * FROM scores"

NAME_SCORE_SQL = f"""WITH {KEY_CATALOG_CTE}
SELECT table_name, column_name,
       CAST(CASE WHEN regexp_matches(table_name, '(Type|Code|Status|Category|Class|Reason|Method|Terms)$')
                   OR regexp_matches(column_name, '(TypeId|CodeId|StatusId)$') THEN 1 ELSE 0 END AS BIGINT)
         AS pk_name_score
FROM (SELECT DISTINCT table_name, column_name FROM kc WHERE is_pk = 1)"""

UNMATCHED_KEY_COLUMNS_SQL = _pipeline() + """SELECT database_name, schema_name, table_name, column_name, is_pk,
       total_rows, distinct_values FROM classified WHERE column_name_pk IS NULL"""

SELECT_CANDIDATES_SQL = _pipeline() + """SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk
FROM classified WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1"""


LOOKUP_SUMMARY_BY_TABLE_SQL = _pipeline() + """, own AS (
  SELECT database_name, schema_name, table_name, max(total_rows) AS total_rows,
         CAST(count(DISTINCT column_name) AS BIGINT) AS key_columns,
         CAST(count(DISTINCT CASE WHEN is_pk = 1 THEN column_name END) AS BIGINT) AS pk_columns
  FROM classified GROUP BY database_name, schema_name, table_name
), as_key AS (
  SELECT database_name_pk, schema_name_pk, table_name_pk,
         max(CASE lookup_class WHEN 'STRONG' THEN 3 WHEN 'CANDIDATE' THEN 2 WHEN 'OTHER' THEN 1 END) AS r,
         bool_or(is_lookup_flag) AS is_lookup,
         CAST(count(DISTINCT CASE WHEN NOT (database_name = database_name_pk AND schema_name = schema_name_pk
                                       AND table_name = table_name_pk)
                             THEN (database_name, schema_name, table_name, column_name) END) AS BIGINT)
           AS referencing_columns
  FROM classified WHERE column_name_pk IS NOT NULL
  GROUP BY database_name_pk, schema_name_pk, table_name_pk
)
SELECT o.database_name, o.schema_name, o.table_name, o.total_rows, o.key_columns, o.pk_columns,
       coalesce(k.referencing_columns, CAST(0 AS BIGINT)) AS referencing_columns,
       CASE k.r WHEN 3 THEN 'STRONG' WHEN 2 THEN 'CANDIDATE' WHEN 1 THEN 'OTHER' END AS lookup_class,
       coalesce(k.is_lookup, false) AS is_lookup
FROM own o LEFT JOIN as_key k
  ON o.database_name = k.database_name_pk AND o.schema_name = k.schema_name_pk AND o.table_name = k.table_name_pk"""


def _audit(same_schema: bool) -> str:
    return _pipeline(same_schema) + """SELECT c.database_name_pk AS database_name, c.schema_name_pk AS schema_name,
       c.table_name_pk AS table_name, c.column_name_pk AS column_name, m.data_to_add_into_pipeline
FROM (SELECT * FROM classified WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1) c
LEFT JOIN lookup_mappings m
  ON m.database_pk = c.database_name_pk AND m.schema_pk = c.schema_name_pk
 AND m.table_pk = c.table_name_pk AND m.pk_name_id = c.column_name_pk
WHERE m.data_to_add_into_pipeline IS NULL"""


def _audit_strict(same_schema: bool) -> str:
    return _pipeline(same_schema) + """SELECT c.database_name_pk AS database_pk, c.schema_name_pk AS schema_pk,
       c.table_name_pk AS table_pk, c.column_name_pk AS pk_name_id, m.data_to_add_into_pipeline
FROM (SELECT DISTINCT database_name_pk, schema_name_pk, table_name_pk, column_name_pk FROM classified
      WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1) c
LEFT JOIN lookup_mappings m
  ON m.database_pk = c.database_name_pk AND m.schema_pk = c.schema_name_pk
 AND m.table_pk = c.table_name_pk AND m.pk_name_id = c.column_name_pk
WHERE m.data_to_add_into_pipeline IS NULL OR m.data_to_add_into_pipeline = ''
ORDER BY 1, 2, 3, 4"""


AUDIT_MISSING_MAPPINGS_SQL = _audit(True)
AUDIT_MAPPINGS_SQL = _audit(False)
AUDIT_REPORT_STRICT_SQL = _audit_strict(True)
AUDIT_MAPPINGS_STRICT_SQL = _audit_strict(False)

ALERT_SUMMARY_SQL = f"""WITH f AS ({AUDIT_MISSING_MAPPINGS_SQL})
SELECT 'LOOKUP_CANDIDATES_MISSING_DATA: ' || string_agg(e, ', ' ORDER BY e) AS message
FROM (SELECT database_name || '.' || schema_name || '.' || table_name || '.' || column_name AS e FROM f)
HAVING count(*) > 0"""

FINDINGS_REPORT_SQL = f"""WITH f AS ({AUDIT_REPORT_STRICT_SQL}),
lines AS (
  SELECT database_pk, schema_pk, table_pk, pk_name_id,
         database_pk || ' | ' || schema_pk || ' | ' || table_pk || ' | ' || pk_name_id || ' | '
           || coalesce(data_to_add_into_pipeline, 'None') AS line
  FROM f
)
SELECT CAST(1 AS BIGINT) AS line_no,
       'database_pk | schema_pk | table_pk | pk_name_id | data_to_add_into_pipeline' AS line
WHERE EXISTS (SELECT 1 FROM lines)
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY database_pk, schema_pk, table_pk, pk_name_id, line) AS BIGINT), line
FROM lines
ORDER BY line_no"""

PROFILE_EVENT_STREAM_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(DISTINCT CAST(\"{c}\" AS VARCHAR)) AS BIGINT) AS distinct_values FROM order_event"
    for c in SOURCE_KEY_COLUMNS["order_event"]
)


# ---------------------------------------------------------------- without the run's load times
# These jobs stamp rows with the instant their run starts, so they are compared on every other column.

_EDGE_COLUMNS = ("database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, "
                 "database_name_pk, schema_name_pk, table_name_pk, column_name_pk, is_pk_pk, total_rows_pk, "
                 "distinct_values_pk")
_METRICS = "pk_num_fk_columns, pk_size_class, pk_name_score, pk_avg_fk_ratio, pk_lookup_score"

PROFILE_KEYS_WITHOUT_LOAD_TIMES_SQL = ATTACH_COUNTS_SQL
INFER_LINKS_WITHOUT_LOAD_TIMES_SQL = f"WITH {PROFILE_CTE},\n{edges_cte(True)}\nSELECT {_EDGE_COLUMNS} FROM edges"
INFER_LINKS_CROSS_SCHEMA_WITHOUT_LOAD_TIMES_SQL = (
    f"WITH {PROFILE_CTE},\n{edges_cte(False)}\nSELECT {_EDGE_COLUMNS} FROM edges")
SCORE_EDGES_WITHOUT_LOAD_TIMES_SQL = _pipeline() + f"SELECT {_EDGE_COLUMNS}, {_METRICS} FROM scored"
DISCOVER_LOOKUPS_WITHOUT_LOAD_TIMES_SQL = (
    _pipeline() + f"SELECT {_EDGE_COLUMNS}, {_METRICS}, is_lookup_flag, lookup_class FROM classified")
DISCOVER_LOOKUPS_CROSS_SCHEMA_WITHOUT_LOAD_TIMES_SQL = (
    _pipeline(False) + f"SELECT {_EDGE_COLUMNS}, {_METRICS}, is_lookup_flag, lookup_class FROM classified")
DISCOVER_LOOKUPS_ENABLED_ONLY_WITHOUT_LOAD_TIMES_SQL = (
    _pipeline(True, True) + f"SELECT {_EDGE_COLUMNS}, {_METRICS}, is_lookup_flag, lookup_class FROM classified")
SPLIT_BY_PK_WITHOUT_LOAD_TIMES_SQL = f"WITH {PROFILE_CTE}\nSELECT * FROM prof WHERE is_pk = 1"
