"""Settings of a discovery run.

Every rule that decides which rows are kept, how names are matched and how keys are scored is a
field here, so that one estate can be profiled with different conventions without code changes.
The defaults describe a SQL Server estate registered for extraction, with key columns named
``...Id`` and lookup tables named like code lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Table-name endings that mark a code list (case-sensitive, at the very end of the name).
LOOKUP_TABLE_SUFFIXES = ("Type", "Code", "Status", "Category", "Class", "Reason", "Method", "Terms")
# Column-name endings that mark a code-list key (case-sensitive, at the very end of the name).
LOOKUP_COLUMN_SUFFIXES = ("TypeId", "CodeId", "StatusId")


def _suffix_pattern(suffixes: tuple[str, ...]) -> str:
    # \z anchors at the very end; Java's $ would also match before a final newline.
    return "(" + "|".join(suffixes) + r")\z"


@dataclass(frozen=True)
class Scoring:
    """Size bounds, weights and class thresholds of the lookup score."""

    small_rows: int = 10_000          # under this: SMALL, size component 1.0
    medium_rows: int = 1_000_000      # under this: MEDIUM
    size_component_rows: int = 100_000  # under this (and not small): size component 0.6
    mid_size_component: float = 0.6
    weight_size: float = 0.4
    weight_refs: float = 0.3
    weight_name: float = 0.2
    weight_ratio: float = 0.1
    flag_threshold: float = 0.6
    strong_threshold: float = 0.75
    candidate_threshold: float = 0.5


@dataclass(frozen=True)
class DiscoveryConfig:
    """What to profile and how to link and score it."""

    # Registry rows to use (exact, case-sensitive).
    source_type: str = "sqlserver"
    table_type: str = "extraction"
    enabled_only: bool = False
    # JSON keys of the table id inside a registry row's configuration.
    ref_keys: tuple[str, str, str] = ("database_name", "schema_name", "table_name")
    # Databases that may be profiled (exact, case-sensitive).
    allowed_databases: tuple[str, ...] = ()
    # A column is a key column when its name matches this (Java regex).
    key_pattern: str = r"(?i)id\z"
    # Link scope: "schema" links within database and schema, "database" across schemas.
    link_scope: str = "schema"
    # Optional regex removed from column names before linking (for prefixed names like o_custkey).
    match_key_strip: str | None = None
    # Name-score patterns (Java regex, case-sensitive).
    table_name_pattern: str = _suffix_pattern(LOOKUP_TABLE_SUFFIXES)
    column_name_pattern: str = _suffix_pattern(LOOKUP_COLUMN_SUFFIXES)
    scoring: Scoring = field(default_factory=Scoring)
    # Most key columns of a table counted in one scan; None counts all at once. A limit keeps
    # fewer values on the shuffle disks at a time, but reads the table once per group of columns.
    max_columns_per_scan: int | None = None

    def with_(self, **changes) -> "DiscoveryConfig":
        return replace(self, **changes)


# The field-service estate whose metadata tables and source files this library ships jobs for.
FIELD_ESTATE_DATABASE = "fieldops"
FIELD_ESTATE = DiscoveryConfig(allowed_databases=("fieldops", "fieldops_archive"))
