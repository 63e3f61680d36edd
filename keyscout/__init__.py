"""keyscout: key profiling and lookup-table discovery on Spark.

Profiles the key columns of registered tables (row counts and exact distinct counts), infers
foreign-key to primary-key links from column names, scores and classifies the tables that look
like lookup (code or dimension) tables, keeps the results current with change-aware merges, and
reports likely lookups that have no curated mapping.
"""

__version__ = "0.1.0"
