"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: So many groups, of some hundred bytes each, are sent to every task.
FEW_GROUPS = 100_000


@dataclass(frozen=True)
class QualityRules:
    """How far a document may lie above what is usual in its language and source.

    A rate is usual up to the group's ``upper`` quantile, if the whole language has such rates too,
    and up to the group's median in any case. So junk that fills a part of a source doesn't raise
    its limits, while a source whose texts are all full of symbols keeps them. The language's figures
    weigh in every group as ``language_rows`` documents.

    Short texts stray more. A rate over n words or lines may exceed the usual one, r, by ``reach``
    times the square root of ``(r + rare) / n``: the deviation expected if such characters or lines
    come by chance, with ``rare`` for those that a group hardly ever has.
    """

    upper: float = 0.75
    reach: float = 6.0
    rare: float = 0.02
    language_rows: int = 200
    accuracy: int = 2000


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds word and line counts to every document, in one pass and without a shuffle.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words`` and
    ``base_failed`` (fewer than 20 words, or more than 30 of 100 words in repeated 8-word
    windows), and the ``RATES``. A null text counts as empty.
    Columns of these names are replaced; the others stay.
    """
    def bare(characters: str):
        return F.length("_text").cast("bigint") - F.length(F.translate("_text", characters, "")).cast("bigint")

    own = [c for c in docs.columns if c.lower() not in _MEASURES]
    # The table's own columns travel in a struct, where no name can clash.
    steps = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    steps = steps.withColumn("_words", F.array_remove(F.split("_text", SPACE, -1), ""))
    steps = steps.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length("_text").cast("bigint") - bare(" \t\n\x0b\x0c\r"),
        "n_symbols": bare("#*$%&|<>"),
        "_marks": F.length(F.regexp_replace("_text", r"[\p{L}\p{N}\s]+", "")),
        "_lines": F.expr(r"transform(filter(split(_text, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]'), x -> xxhash64(x))"),
        "_windows": F.expr(f"transform(slice(_words, 1, greatest(size(_words) - {WINDOW - 1}, 0)), (w, i) -> xxhash64(slice(_words, i + 1, {WINDOW})))"),
    })
    # Only texts with a repeated window are sorted; equal windows then stand side by side.
    steps = steps.withColumn("_sorted", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
        "THEN sort_array(transform(_windows, (x, i) -> struct(x AS h, i AS i))) END"))
    steps = steps.withColumn("_starts", F.expr(
        "sort_array(transform(filter(_sorted, (e, j) -> (j > 0 AND _sorted[greatest(j - 1, 0)].h = e.h) "
        "OR (j < size(_sorted) - 1 AND _sorted[least(j + 1, size(_sorted) - 1)].h = e.h)), e -> e.i))"))
    steps = steps.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        # The row number, always 0 or more, keeps Spark from copying all steps into later filters.
        "n_repeat_words": F.expr(
            f"if(monotonically_increasing_id() < 0, 0L, coalesce(aggregate(transform(_starts, (p, j) -> CASE WHEN j = size(_starts) - 1 THEN {WINDOW} "
            f"ELSE least({WINDOW}, _starts[least(j + 1, size(_starts) - 1)] - p) END), 0L, (a, x) -> a + x), 0L))"),
    })
    words = F.greatest("n_words", F.lit(1))
    steps = steps.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "symbol_rate": F.col("n_symbols") / words,
        "mark_rate": (F.col("_marks") - F.col("n_symbols")) / words,
        "n_lines": F.size("_lines").cast("bigint"),
        "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
    })
    return steps.select("row.*", *_MEASURES)


#: The rates that have limits, and what each is a rate over.
RATES = {"symbol_rate": "n_words", "mark_rate": "n_words", "dup_line_rate": "n_lines"}
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", *RATES)


def usual_rates(measures: DataFrame, rules: QualityRules) -> DataFrame:
    """``lang, source`` and the usual highest value of each rate there, one row per group.

    Spark keeps a quantile sketch per group in every task and merges them, so a hot source sends
    one sketch per task, not its rows. The same pass sketches the languages.
    """
    parts = [F.percentile_approx(rate, [0.5, rules.upper], rules.accuracy).alias(rate) for rate in RATES]
    found = saved(measures.groupingSets([["lang", "source"], ["lang"]], "lang", "source").agg(
        F.grouping_id().alias("whole"), F.count(F.lit(1)).alias("n"), *parts), "quality-sketches")
    languages = found.filter("whole > 0").select(F.col("lang").alias("language"), *[F.col(r)[1].alias(f"all_{r}") for r in RATES])
    groups = found.filter("whole = 0").join(languages, F.col("lang").eqNullSafe(F.col("language")))
    own = F.col("n") / (F.col("n") + rules.language_rows)

    def usual(rate: str):
        middle, high, everywhere = F.col(rate)[0], F.col(rate)[1], F.col(f"all_{rate}")
        return own * F.greatest(middle, F.least(high, everywhere)) + (1 - own) * everywhere

    return groups.select("lang", "source", *[usual(r).alias(r) for r in RATES])


def judged(measures: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Adds ``kept`` to the result of :func:`measured`, which is read twice and best stored before.

    A document is kept unless its base rules failed or one of its rates lies too far above what is
    usual in its language and source. Documents with a null language or source form groups of
    their own.
    """
    rules = rules or QualityRules()
    groups = usual_rates(measures, rules).select(F.struct("*").alias("usual"))
    if groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS:
        groups = F.broadcast(groups)  # the texts then stay where they are
    rows = measures.select(F.struct(*[F.col(f"`{c}`") for c in measures.columns if c.lower() != "kept"]).alias("row"))
    found = rows.join(groups, F.col("row.lang").eqNullSafe(F.col("usual.lang")) & F.col("row.source").eqNullSafe(F.col("usual.source")), "left")
    kept = ~F.col("row.base_failed")
    for rate, over in RATES.items():
        usual = F.col(f"usual.{rate}")
        stray = rules.reach * F.sqrt((usual + rules.rare) / F.greatest(F.col(f"row.{over}"), F.lit(1)))
        kept = kept & (F.col(f"row.{rate}") <= usual + stray)
    return found.select("row.*", kept.alias("kept"))


def judge(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """``docs`` with the measures and ``kept``: see :func:`measured` and :func:`judged`.

    Every text is measured once and stored with its measures. Columns with the names of new ones are
    replaced. An empty table gives an empty result, and no row is dropped here.
    """
    return judged(saved(measured(docs), "quality-measures"), rules)
