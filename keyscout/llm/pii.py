"""Personal data replaced by keyed surrogates of the same kind and form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Given names by gender and script. A name is replaced by another of its own list.
GIVEN_NAMES = {
    "female": "Alice Anna Carla Clara Claire Elena Emma Helen Ines Julia Laura Lucia Marie Marta Nina Olga Paula Petra Rosa Sofia",
    "male": "Adam Bruno Carlos David Diego Emil Felix Hans Hugo Jan Jorge Karl Louis Marco Oscar Paul Peter Pierre Simon Thomas",
    "female, Cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
    "male, Cyrillic": "Антон Борис Виктор Денис Иван Максим Олег Павел Роман Юрий",
}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа"
# Letters of names that change places with letters of their own line, besides A to Z: 36 at most.
ALPHABETS = [
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýœ",
    "ąćčďđęěğłńňőřśşšťůűźżžāēīūģķļņ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяёіїє",
    "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
]
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_KEY = r"(?:sk|pk|ghp|AKIA|xox[a-z])[-_A-Za-z0-9]"
_GAP = r"[ \u00a0\u202f()./-]{0,2}"
# The kinds in the order in which they are tried at each place of a text.
PATTERNS = {
    # Lengths are bounded as in real addresses, so a long word is not read again from each of its letters.
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,20}[A-Za-z]{2,63}",
    "secret": rf"(?<![A-Za-z0-9])(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}}|{_KEY}{{16,}})(?![A-Za-z0-9])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "number": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\d)",
    # Ten digits as 3-3-4; a country code and digits in groups of any size; or a leading 0 and such groups, but no date.
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)"
             rf"|(?<!\d)(?:\+|00)[1-9](?:{_GAP}\d){{7,14}}(?!\d)"
             rf"|(?<![\p{{L}}\d])(?<!\d[.,/:-])(?!\d\d[./-]\d\d[./-]\d\d(?:\d\d)?(?![\d./-]))\(?0[1-9](?:{_GAP}\d){{7,10}}(?!\d)",
    "name": rf"(?<![\p{{L}}])(?:{TITLES})\.?(?: (?:{TITLES})\.?)* \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
FOUND = "|".join(f"(?:{p})" for p in PATTERNS.values())
_TITLE = rf"^(?:{TITLES})\.?$"
_NAMED = rf"(?:{TITLES})\.? \p{{Lu}}"
# Matches every text in which FOUND matches.
_MAYBE = rf"[0-9@]|{_NAMED}|{_KEY}{{16}}|[a-f]{{32}}|[A-F]{{32}}"
_LATIN, _DIGITS26 = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"
_DIGITS36 = "0123456789" + _LATIN
ROUNDS = 6


def _sql(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _keyed(key: str, *parts: str) -> str:
    """SQL for a number below 2**60 that nobody can tell without the key."""
    return f"cast(conv(left(sha2(concat_ws('|', {', '.join((key, *parts))}), 256), 15), 16, 10) AS bigint)"


def _shuffled(number: str, low: str, high: str, tweak: str, key: str) -> str:
    """A keyed permutation of the numbers below ``low * high``, as a Feistel network."""
    return (
        f"aggregate(sequence(1, {ROUNDS}), struct(({number}) DIV {high} AS l, ({number}) % {high} AS r), (s, i) -> "
        f"if(i % 2 = 1, struct((s.l + {_keyed(key, 'i', 's.r', tweak)} % {low}) % {low} AS l, s.r AS r), "
        f"struct(s.l AS l, (s.r + {_keyed(key, 'i', 's.l', tweak)} % {high}) % {high} AS r)), s -> s.l * {high} + s.r)")


def _run(tweak: str, key: str, scripts: bool) -> str:
    """The surrogate of ``run``: digits for digits and letters for letters, as many and in the same case."""
    def sized(base: object) -> tuple[str, str]:
        return (f"cast(round(pow({base}, length(run) DIV 2)) AS bigint)",
                f"cast(round(pow({base}, length(run) - length(run) DIV 2)) AS bigint)")

    def letters(alphabet: str, digits: str, base: object) -> str:
        number = f"cast(conv(translate(lower(run), {alphabet}, '{digits}'), {base}, 10) AS bigint)"
        made = f"translate(lpad(lower(conv(cast({_shuffled(number, *sized(base), tweak, key)} AS string), 10, {base})), length(run), '0'), '{digits}', {alphabet})"
        return f"transform(array({made}), x -> CASE WHEN run = lower(run) THEN x WHEN run = upper(run) THEN upper(x) ELSE initcap(x) END)[0]"

    digits = f"lpad(cast({_shuffled('cast(run AS bigint)', *sized(10), tweak, key)} AS string), length(run), '0')"
    others = "run"
    if scripts:
        own = f"filter(array({', '.join(map(_sql, ALPHABETS))}), x -> locate(lower(left(run, 1)), x) > 0)"
        others = f"coalesce(get(transform({own}, abc -> {letters('abc', _DIGITS36, 'length(abc)')}), 0), run)"
    return f"CASE WHEN run rlike '^[0-9]' THEN {digits} WHEN run rlike '^[A-Za-z]' THEN {letters(_sql(_LATIN), _DIGITS26, 26)} ELSE {others} END"


def _chain(runs: str, kind: str, key: str, scripts: bool) -> str:
    """Replaces run after run, each depending on the runs before it, and reverses their order."""
    return (
        f"aggregate({runs}, struct(cast(array() AS array<string>) AS made, xxhash64({kind}) AS seen), (a, run) -> "
        f"struct(concat(array({_run('a.seen', key, scripts)}), a.made) AS made, xxhash64(a.seen, lower(run)) AS seen), a -> a.made)")


def _reshaped(value: str, kind: str, key: str, scripts: bool = False) -> str:
    """A keyed permutation of all strings of one form: a forward and a backward chain of runs.

    Different strings get different surrogates, the same string always the same. Letters of
    ``ALPHABETS`` stay as they are unless ``scripts`` is set.
    """
    more = [abc + abc.upper() for abc in ALPHABETS] if scripts else []
    parts = ["[0-9]{1,18}", "[A-Za-z]{1,13}", *[f"[{abc}]{{1,12}}" for abc in more], f"[^0-9A-Za-z{''.join(more)}]+"]
    runs = f"regexp_extract_all({value}, '{'|'.join(parts)}', 0)"
    return f"array_join({_chain(_chain(runs, kind, key, scripts), kind, key, scripts)}, '')"


def _address(value: str, key: str) -> str:
    parts = f"split({value}, '[.]')"
    number = " + ".join(f"cast({parts}[{i}] AS bigint) * {256 ** (3 - i)}" for i in range(4))
    mixed = _shuffled(number, "65536L", "65536L", "'address'", key)
    return f"aggregate(array({mixed}), '', (a, n) -> concat_ws('.', n DIV 16777216, n DIV 65536 % 256, n DIV 256 % 256, n % 256))"


def _name(value: str, key: str) -> str:
    """Titles and form of the name stay; a known given name becomes another one of its gender and script.

    No other name becomes a known one or a title: it is then replaced again, so that all names stay apart."""
    listed = "array(" + ", ".join(map(_sql, [*" ".join(GIVEN_NAMES.values()).split(), *TITLES.split("|")])) + ")"
    choices = []
    for label, names in GIVEN_NAMES.items():
        known, n = "array(" + ", ".join(map(_sql, names.split())) + ")", len(names.split())
        turn = f"(1 + {_keyed(key, _sql(label))} % {n - 1})"
        choices.append(f"WHEN array_contains({known}, w) THEN {known}[cast((array_position({known}, w) - 1 + {turn}) % {n} AS int)]")
    other = f"aggregate(sequence(1, 9), w, (a, i) -> if(i = 1 OR array_contains({listed}, a), {_reshaped('a', _sql('name'), key, scripts=True)}, a))"
    word = f"CASE WHEN w rlike {_sql(_TITLE)} THEN w {' '.join(choices)} ELSE {other} END"
    return f"array_join(transform(split({value}, ' '), w -> {word}), ' ')"


def surrogate(value: str, key: str) -> str:
    """SQL for the surrogate of the entity in the SQL expression ``value``."""
    match = {kind: f"{value} rlike {_sql(f'^(?:{p})$')}" for kind, p in PATTERNS.items()}
    at = f"locate('@', {value})"
    host = f"substring({value}, {at})"
    # Reserved example domains belong to nobody; of others only the ending stays.
    email = (
        f"concat({_reshaped(f'left({value}, {at} - 1)', f'lower({host})', key)}, "
        f"CASE WHEN lower({host}) rlike '[.@]example[.](com|org|net)$' THEN {host} "
        f"ELSE concat({_reshaped(f'regexp_replace({host}, {_sql(r'[.][^.]+$')}, {_sql('')})', _sql('host'), key)}, regexp_extract({host}, {_sql(r'[.][^.]+$')}, 0)) END)")
    hexed = f"left(sha2(concat({key}, lower({value})), 256), length({value}))"
    secret = f"CASE WHEN {value} rlike '^[0-9a-f]+$' THEN {hexed} WHEN {value} rlike '^[0-9A-F]+$' THEN upper({hexed}) ELSE {_reshaped(value, _sql('secret'), key)} END"
    country = f"regexp_extract({value}, {_sql(r'^(?:[+][0-9]{1,3}[ \u00a0\u202f./-]|[(]?0)')}, 0)"
    phone = f"concat({country}, {_reshaped(f'substring({value}, length({country}) + 1)', country, key)})"
    return (
        f"CASE WHEN {match['email']} THEN {email} WHEN {match['secret']} THEN {secret} "
        f"WHEN {match['address']} THEN {_address(value, key)} WHEN {match['number']} THEN {_reshaped(value, _sql('number'), key)} "
        f"WHEN {match['phone']} THEN {phone} ELSE {_name(value, key)} END")


def _with_names(found: str) -> str:
    """SQL for a pattern that also finds the names in the entities ``found`` where they stand
    without a title, or NULL if there are none."""
    names = f"filter({found}, e -> e rlike {_sql('^' + PATTERNS['name'] + '$')})"
    words = f"array_distinct(filter(flatten(transform({names}, e -> split(e, ' '))), w -> NOT w rlike {_sql(_TITLE)}))"
    bare = f"concat('(?:', array_join({words}, '|'), ')')"
    return (f"CASE WHEN size({words}) > 0 THEN concat({_sql(FOUND + '|' + r'(?<!\p{L})')}, {bare}, "
            f"'(?: ', {bare}, {_sql(r')?(?!\p{L})')}) END")


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replaces e-mail addresses, secrets, IP addresses, phone, card and identity numbers, and
    names after a title, in the whole text of every document, and adds how many there were. A name
    that stands after a title once is replaced everywhere in its document.

    The surrogate is a function of the key and the entity alone, so one entity has the same
    surrogate everywhere, without a table of entities. Keep ``key`` secret: with it, all but secrets
    can be turned back, and without it nothing can. For all kinds but secrets it is a
    permutation of the strings of that form, so different entities stay different; secrets get a
    keyed digest of their length. :func:`collisions` checks this over a table. Texts without an
    entity, empty and null texts stay as they are; a column named as ``count`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != count.lower()]
    # The table's own columns travel in a struct, where no name can clash.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text}`").alias("text"))
    found = found.withColumn("found", F.when(F.col("text").rlike(_MAYBE), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))))
    found = found.withColumn("pattern", F.when(F.col("text").rlike(_NAMED), F.expr(_with_names("found"))))
    found = found.withColumn("found", F.when(F.col("pattern").isNull(), F.col("found")).otherwise(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
    found = found.withColumn("made", F.expr(f"transform(found, e -> {surrogate('e', _sql(key))})"))
    found = found.withColumn("rest", F.when(F.size("found") > 0, F.when(F.col("pattern").isNull(), F.split("text", FOUND, -1)).otherwise(F.split("text", F.col("pattern"), -1))))
    filled = F.expr("array_join(transform(rest, (part, i) -> if(i = 0, part, concat(made[greatest(i - 1, 0)], part))), '')")
    value: Column = F.when(F.size("found") > 0, filled).otherwise(F.col("text"))
    out = [value.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept]
    return found.select(*out, F.greatest(F.coalesce(F.size("found"), F.lit(0)), F.lit(0)).cast("bigint").alias(count))


def collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity, or that are an entity's own value.

    ``surrogate, n_entities``; an empty result means that the replacements keep entities apart.
    Case doesn't tell entities apart.
    """
    found = docs.filter(F.col(text).rlike(_MAYBE)).select(F.explode(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))).alias("entity"))
    pairs = found.distinct().withColumn("surrogate", F.expr(surrogate("entity", _sql(key))))
    groups = pairs.groupBy(F.lower("surrogate").alias("surrogate")).agg(
        F.count_distinct(F.lower("entity")).alias("n_entities"), F.max(F.lower("entity") == F.lower("surrogate")).alias("_same"))
    return groups.filter("n_entities > 1 OR _same").select("surrogate", "n_entities")
