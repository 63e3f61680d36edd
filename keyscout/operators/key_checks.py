"""Which columns, alone or together, identify a table's rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.functions.text import sql_identifier
from keyscout.operators.profile import number_and_text

Key = tuple[str, ...]
#: Rows in which most column sets already show that they repeat.
TRIAL_ROWS = 100_000


def _texts(df: DataFrame, key: Key) -> str:
    """SQL for a key's members as texts that differ where the values do; NULL if a member is."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    texts, null = [], []
    for column in key:
        number, text = number_and_text(sql_identifier(column), kinds[column])
        texts.append(f"coalesce(CAST({number} AS STRING), {text})")
        null.append(f"{sql_identifier(column)} IS NULL")
    return f"CASE WHEN NOT ({' OR '.join(null)}) THEN array({', '.join(texts)}) END"


def key_counts(df: DataFrame, keys: list[Key]) -> dict[Key, tuple[int, int, int]]:
    """Per key: the table's rows, those with NULL in a member, and the rows that repeat an earlier
    one's members. All keys are counted in one scan."""
    if not keys:
        return {}
    entries = ", ".join(f"struct({i} AS key_no, {_texts(df, key)} AS members)" for i, key in enumerate(keys))
    groups = df.selectExpr(f"inline(array({entries}))").groupBy("key_no", "members").agg(F.count("*").alias("n"))
    counts = groups.groupBy("key_no").agg(F.sum("n"), F.sum(F.expr("if(members IS NULL, n, 0L)")), F.sum(F.expr("if(members IS NULL, 0L, n - 1)")))
    found = {row[0]: tuple(row[1:]) for row in counts.collect()}
    return {key: found.get(i, (0, 0, 0)) for i, key in enumerate(keys)}


def repeated_members(df: DataFrame, key: Key) -> DataFrame:
    """``members, n_rows``: the member values, as texts, that more than one row has."""
    return df.selectExpr(f"{_texts(df, key)} AS members").filter("members IS NOT NULL").groupBy("members").agg(
        F.count("*").alias("n_rows")).filter("n_rows > 1")


def minimal_keys(df: DataFrame, columns: list[str]) -> list[Key]:
    """The smallest sets of ``columns`` that no two rows agree in, members in the given order.

    Columns that hold a NULL are left out. Sets grow by one column at a time, and none that
    contains a key already found is looked at. All sets of one size are counted in one scan. Before
    that, a few rows rule out the sets that repeat even there; this never rules out a key.
    An empty table has no key, and neither has one with rows that agree in all columns.
    """
    counts = key_counts(df, [(c,) for c in columns])
    usable = [c for c in columns if counts[c,][0] and not counts[c,][1]]
    found = [(c,) for c in usable if not counts[c,][2]]
    rest = [c for c in usable if (c,) not in found]
    if len(rest) < 2 or key_counts(df, [tuple(rest)])[tuple(rest)][2]:
        return found  # what all columns together don't tell apart, no part of them does
    trial = df.select(*map(sql_identifier, rest)).limit(TRIAL_ROWS)
    for size in range(2, len(rest) + 1):
        sets = [s for s in combinations(rest, size) if not any(set(key) <= set(s) for key in found)]
        if not sets:
            break
        likely = [s for s, (_, _, repeated) in key_counts(trial, sets).items() if not repeated]
        found += [s for s, (_, _, repeated) in key_counts(df, likely).items() if not repeated]
    return found
