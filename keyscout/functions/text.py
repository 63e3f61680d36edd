"""Column expressions over names and JSON text. All are Spark built-ins, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space at either end of a string. (?U) makes \s follow the Unicode
# White_Space property, so tab, newline, no-break space and the like are all stripped.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner white space stays."""
    return F.regexp_replace(_as_col(col), _OUTER_WHITESPACE, "")


def strip_outer_whitespace_sql(ref: str) -> str:
    """SQL text of :func:`strip_outer_whitespace` for a column reference."""
    return f"regexp_replace({ref}, {sql_string(_OUTER_WHITESPACE)}, '')"


# A JSON number outside of strings: what follows it up to the end holds whole strings only.
_JSON_NUMBER = (r'(?s)-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+'
                r'(?=[^"\\]*+(?:(?:\\.|"[^"\\]*+(?:\\.[^"\\]*+)*+")[^"\\]*+)*+\z)')


def json_scalar_sql(doc: str, key: str, variant: str | None = None) -> str:
    """SQL text of :func:`json_scalar`; ``doc`` is a column name, and ``variant`` that of a column
    with the parsed document."""
    parsed = sql_identifier(variant) if variant else f"try_parse_json({sql_identifier(doc)})"
    path = sql_string(f"$.{key}")
    kind = f"schema_of_variant(try_variant_get({parsed}, {path}, 'variant'))"
    # Parsing a number loses its spelling, so numbers are read again as strings.
    quoted = f"regexp_replace({sql_identifier(doc)}, {sql_string(_JSON_NUMBER)}, '\"$0\"')"
    return (f"CASE WHEN startswith({kind}, 'OBJECT') OR startswith({kind}, 'ARRAY') THEN NULL "
            f"WHEN {kind} RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)' THEN try_variant_get(try_parse_json({quoted}), {path}, 'string') "
            f"ELSE try_variant_get({parsed}, {path}, 'string') END")


def json_scalar(doc: str, key: str) -> Column:
    """Text of a top-level JSON scalar: strings as their text, numbers and booleans as the document
    spells them.

    A missing key, JSON null, an object, an array, malformed JSON or a NULL document give NULL.
    ``doc`` is a column name.
    """
    return F.expr(json_scalar_sql(doc, key))


def name_matches(col: Column | str, pattern: str) -> Column:
    """True when the name matches a Java regular expression (NULL names give false)."""
    return F.coalesce(_as_col(col).rlike(pattern), F.lit(False))


def loose_name(col: Column | str) -> Column:
    """A name compared without regard to case or trailing spaces (SQL Server's default)."""
    return F.lower(F.rtrim(_as_col(col)))


def loose_name_sql(ref: str) -> str:
    """SQL text of :func:`loose_name`."""
    return f"lower(rtrim({ref}))"


def quote_column(name: str) -> Column:
    """A column reference for any name, including ones with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_identifier(name: str) -> str:
    """A name quoted for Spark SQL text (backticks, inner backticks doubled)."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str | None) -> str:
    """A string literal for Spark SQL text, with quotes and backslashes escaped; None gives NULL."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def project(df, columns: list[str]):
    """``df`` with exactly ``columns`` in that order; no new projection when it already has them."""
    return df if df.columns == list(columns) else df.selectExpr(*[sql_identifier(c) for c in columns])


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
