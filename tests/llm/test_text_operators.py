"""Text operators on small tables that the tests build, against plain versions and by property."""

import hashlib
import re
import time

import numpy as np
import pytest

from keyscout.llm import html_text, language_id, mixing, pii, quality, repeated_text, shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def invented(seed, n=60):
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    draw = np.random.default_rng(seed)
    vocabulary = ["".join(draw.choice(list("abcdeé"), draw.integers(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choice(vocabulary, draw.integers(1, 160))) for _ in range(n)]
    passage = " ".join(draw.choice(vocabulary, 40))
    for i in range(0, n, 4):
        words = texts[i].split(" ")
        words[draw.integers(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[1], texts[0].upper(), f"{texts[2]} {passage} {texts[3]}", f"{passage} {texts[5]}", "ab" * 400, "ab" * 300, "z" * 250, "", None, " \n\t ", "one", "one two"]
    return [(int(k), t, "en" if i % 3 else None, f"s{i % 2}", "x") for i, (k, t) in enumerate(zip(draw.permutation(len(texts)) - 5, texts))]


def roots(ids, pairs):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("words,percent", [(5, 80), (4, 85), (1, 50)])
def test_similar_documents_match_all_pairs(spark, words, percent):
    rows = invented(words)
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA), shingle_join.SimilarityRule(words, percent)).collect()
    assert len(links) > 5
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), c) for i, c in roots(sets, links).items()}


def test_similar_documents_of_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_a_scan_of_all_strings(spark, seed):
    rows, seen, expected = invented(seed), set(), {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered[k : k + 100] = True
            seen.add(data[k : k + 100])
        kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        expected[i] = (len(data), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_quality_measures_and_limits(spark):
    clean = " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(i, f"{clean} end{i}", "en", "a", "x") for i in range(30)]
    rows += [(100, clean.replace(" ", "&&& "), "en", "a", "x"), (101, "same words " * 30, "en", "a", "x"), (102, None, None, None, None),
             (103, "a b\na b\n\n c\nc", "de", "b", "x"), (104, clean, None, None, "x")]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(i for i in found if not found[i].kept) == [100, 101, 102, 103]
    assert found[101].n_repeat_words == 60 and found[101].base_failed and not found[100].base_failed
    assert (found[102].n_words, found[102].word_chars, found[103].n_words, found[103].n_dup_lines) == (0, 0, 6, 1)
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [40, 400])
def test_quality_limits_hold_in_sources_with_much_junk(spark, n):
    # Three of ten texts of one source are deliberately corrupted with symbols for the test.
    clean = " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(i, clean.replace(" ", "&&& ") if i % 10 < 3 else clean, "en", "dirty", "x") for i in range(n)]
    rows += [(n + i, clean, "en", "clean", "x") for i in range(n)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found if not r.kept} == {i for i in range(n) if i % 10 < 3}


def test_quality_limits_follow_the_habits_of_a_source(spark):
    # One source writes code, the other prose; the same text is usual in one and junk in the other.
    prose, code = " ".join(f"word{i}" for i in range(200)) + ".", " ".join(f"call{i}(&x, *y)" for i in range(100))
    rows = [(i, f"{prose} {i}", "en", "news", "x") for i in range(250)] + [(1000 + i, f"{code} {i}", "en", "forum", "x") for i in range(250)]
    rows += [(5000, code, "en", "news", "x"), (5001, code, "en", "forum", "x")]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"row": quality.F.lit(1), "_text": quality.F.lit("own"), "n": quality.F.lit(None)})
    found = quality.judge(table).collect()
    assert {r.doc_id for r in found if not r.kept} == {5000} and all((r.row, r._text, r.n) == (1, "own", None) for r in found)


def test_quality_counts_match_a_plain_version(spark):
    draw = np.random.default_rng(8)
    some = ["a", "b#", "*", "é$", "word", "\u00a0", "x|y"]
    texts = ["".join(draw.choice(some) + draw.choice([" ", "\n", "\t", " \n", "  ", "\r\n"]) for _ in range(n)) for n in [0, 1, 7, 8, 9, *range(10, 90)]]
    texts += ["a b c d e f g h " * 3, "\n\n", None]
    found = {r.doc_id: r for r in quality.measured(spark.createDataFrame([(i, t, "en", "a", "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_mix_reaches_targets_in_whole_copies(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [None, "a", "b", "c"][i % 4 if i % 3 else 1], int(draw.integers(0, 400))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert found.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert found.copies.between(0, 3).all()
    sources = found.assign(taken=found.copies * found["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert abs(sources.taken / sources.target - 1).max() < 0.02
    assert sources.target.sum() == pytest.approx(sources.source_size.sum()) and (sources.target <= 3 * sources.source_size + 1e-6).all()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_surrogates_keep_form_and_entities_apart(spark):
    # All persons, numbers and secrets here are made up for the test.
    texts = ["Mail ann.lee7@mail.example.com or ANN.LEE7@MAIL.EXAMPLE.COM, call +1 (201) 555-0173.", "ann.lee7@mail.example.com is at 10.20.30.40; card 4000123412341234",
             "Mrs Anna Keller and Mr Hans Keller, token " + "0a1b" * 10, "Nothing here: version 3.1, 42 and 2024.", "", None]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in pii.replace_entities(docs, "key").collect()}
    mails = [m for i in (0, 1) for m in re.findall(r"\S+@mail\.example\.com", found[i].text, re.I)]
    assert len({m.lower() for m in mails}) == 1 and len(mails) == 3 and "lee7" not in mails[0]
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[0].text) and "555-0173" not in found[0].text
    assert re.search(r"card \d{16}$", found[1].text) and "10.20.30.40" not in found[1].text
    first = re.match(r"Mrs (\w+) (\w+) and Mr (\w+) (\w+), token [0-9a-f]{40}$", found[2].text)
    assert first[1] in pii.GIVEN_NAMES["female"].split() and first[3] in pii.GIVEN_NAMES["male"].split()
    assert first[2] == first[4] != "Keller"
    assert [found[i].text for i in (3, 4, 5)] == texts[3:] and [found[i].n_replaced for i in range(6)] == [3, 3, 3, 0, 0, 0]
    many = spark.range(3000).selectExpr("id AS doc_id", "concat('a', id % 1500, '@x.example.org ', lpad(id, 13, '7')) AS text")
    assert pii.collisions(many, "key").filter("n_entities > 1").count() == 0


def test_names_of_all_scripts_are_replaced_wherever_they_stand(spark):
    # All persons here are made up for the test.
    texts = ["Господин Сергей Петров и Господин Иван Петров. Петров молчит.", "Mr Hans Keller left. Keller said so, Hans Keller too; Kellerman stays.",
             "Frau Jürgens-Amt, Herr Dr Müller, Mr Παπαδάκη", "Anna and Keller without a title"]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in pii.replace_entities(docs, "key").collect()}
    cyrillic = re.match(r"Господин (\w{6}) (\w{6}) и Господин (\w+) (\w{6})\. (\w{6}) молчит\.$", found[0].text)
    assert cyrillic[1] != "Сергей" and cyrillic[2] == cyrillic[4] == cyrillic[5] != "Петров" and cyrillic[3] != "Иван"
    latin = re.match(r"Mr (\w+) (\w+) left\. (\w+) said so, (\w+) (\w+) too; Kellerman stays\.$", found[1].text)
    assert latin[2] == latin[3] == latin[5] != "Keller" and latin[1] == latin[4] != "Hans"
    assert not re.search("Jürgens|Müller|Παπαδάκη|ü.*ü", found[2].text) and "Herr Dr " in found[2].text
    assert found[3].text == texts[3] and [found[i].n_replaced for i in range(4)] == [3, 3, 3, 0]


def test_phone_layouts_and_keys_without_digits(spark):
    # All numbers and keys here are made up for the test.
    phones = ["+49 30 1234567", "+33 1 23 45 67 89", "030 1234567", "+34 912 345 678", "+44 20 7946 0958", "01 23 45 67 89", "020 7946 0958",
              "+49 (0)30 1234567", "0171/1234567", "(030) 1234567", "0049 30 1234567", "01.23.45.67.89", "+1 (201) 555-0173"]
    kept = ["01.02.2024 10:30", "01/02/2024", "2024-01-02 03", "0.123456789", "12 345 678", "01-02-24 1030"]
    card, secret = "0123 4123 4123 4123", "sk_live_" + "abcdefgh" * 3
    texts = [f"Call {x}, please" for x in [*phones, *kept, card]] + [f"The key is {secret}."]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    found = [r for r in pii.replace_entities(docs, "key").orderBy("doc_id").collect()]
    assert [r.n_replaced for r in found] == [1] * len(phones) + [0] * len(kept) + [1, 1]
    assert all((r.text == t) == (r.n_replaced == 0) for r, t in zip(found, texts))
    assert all(re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", t) for r, t in zip(found[:-1], texts)) and secret not in found[-1].text


def test_long_words_and_clashing_columns(spark):
    # Made-up texts: words as long as a book, a mail address after one, and columns named like inner steps.
    texts = ["1" + "a" * 1_000_000, "a." * 500_000, "x" * 300_000 + " ann@mail.example.com", "-ann@mail.example.com"]
    docs = spark.createDataFrame([(i, t, "old", "me@mail.example.com") for i, t in enumerate(texts)], "doc_id long, text string, found string, row string")
    began = time.monotonic()
    found = {r.doc_id: r for r in pii.replace_entities(docs, "key").collect()}
    assert time.monotonic() - began < 30
    assert [found[i].n_replaced for i in range(4)] == [0, 0, 1, 1] and found[0].text == texts[0] and found[1].text == texts[1]
    assert found[2].text.split()[1] == found[3].text[1:] != "ann@mail.example.com"
    assert all((r.found, r.row) == ("old", "me@mail.example.com") for r in found.values())
    other = {r.doc_id: r.text for r in pii.replace_entities(docs.filter("doc_id = 3"), "another key").collect()}
    assert other[3] != found[3].text


def test_surrogates_of_names_stay_apart(spark):
    # Three-letter names: some would become the listed "Jan" if that weren't ruled out.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"{a.upper()}{b}{c}" for a in letters for b in letters for c in letters]
    made = spark.createDataFrame([(f"Mr {n}",) for n in names], "entity string").select(pii.F.expr(pii.surrogate("entity", "'key'"))).collect()
    assert len({r[0] for r in made}) == len(names)


def test_main_text():
    page = ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp;\n line</h1><p>Short.</p><p><b>Long " + "text " * 30 + "<br>More</p>"
            "<aside>See also</aside><p>End</p></article><section class=comments><p>" + "I disagree. " * 20 + "</p></section><footer>&copy; me</footer>")
    assert html_text.main_text(page) == "Head & line\nShort.\nLong " + "text " * 29 + "text\nMore\nEnd"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<p>" + "a b " * 40 + "</p><nav>Menu</nav><div><a>x</a></div>") == "a b " * 39 + "a b"


def test_main_text_outside_articles():
    story = "a b " * 39 + "a b"
    assert html_text.main_text(f"<div><h1>Head</h1><p>{story}</p></div><article>Teaser</article><article>Other</article>") == f"Head\n{story}"
    assert html_text.main_text(f"<article><p>{story}</p><aside>See</aside>End</article><article>Teaser</article>") == f"{story}\nEnd"


def test_main_text_inside_marked_elements():
    story = "a b " * 39 + "a b"
    side = "<div class=sidebar>" + "Other pages. " * 5 + "</div>"
    for wrapper in ("div class='page has-sidebar'", "div class='page-widget'", "form id=all"):
        assert html_text.main_text(f"<{wrapper}><article><p>{story}</p></article>{side}</{wrapper.split()[0]}>") == story
    assert html_text.main_text(f"<div><p>{story}</p></div><div class=comments>{'I disagree. ' * 40}</div>") == story


def test_main_text_after_elements_without_end_tag():
    story = "a b " * 39 + "a b"
    for left_open in ("<p class=notice>Cookies<p>{}</p>", "<ul><li class=menu-item>Home<li>{}</ul>", "<table><tr><td class=menu>Home<td>{}</table>",
                      "<table><tr class=menu><td>Home<tr><td>{}</table>", "<div><p class=notice>Cookies</div>{}"):
        assert html_text.main_text(left_open.format(story) + f"<p>{story}</p>") == f"{story}\n{story}"


@pytest.mark.parametrize("page", [
    '<article title="The hidden cost">{}</article>', '<div class="prose hidden md:block">{}</div>', "<p data-x=don't>{}</p><p>It's</p>",
    "<script src=/js/>var a = 'no';</script><p>{}</p>", "<!--><p>{}</p>", "<!---><p>{}</p>", "<p>{}</p><!-- <p>no</p> --!>", '<p title="a > b" data-note="display:none">{}</p>',
    "<div hidden>no</div><p>{}</p>", "<div HIDDEN=''>no</div><p>{}</p>", "<div style='color:red; display : none'>no</div><p>{}</p>",
    "<div data-a=1 aria-hidden='true'>no</div><p>{}</p>", "<svg/><p>{}</p>", "<p class=a/>{}</p>", "<script>no</script foo><p>{}</p>", "</ bogus><p>{}</p>",
    '<a href="x"title="hidden">{}</a>',
])
def test_attributes_are_read_as_names_and_values(page):
    story = "a b " * 39 + "a b"
    assert html_text.main_text(page.format(story)).removesuffix("\nIt's") == story


def test_odd_markup_takes_no_longer_than_its_length():
    for piece in ("<", "<a ", "<a b='", '<a b="c', "<!--", "</", "<p>", "<a b=c/"):
        html_text.main_text(piece * 20000)


def test_languages_on_held_out_texts(spark):
    draw = np.random.default_rng(1)
    parts = {"aa": "ka lo mi tu ran".split(), "bb": "sch ung ein ver ß".split(), "cc": "eau oi tion é que".split()}
    rows = [(i, " ".join("".join(draw.choice(parts[k], 3)) for _ in range(12)), k, None, "x") for i in range(240) for k in [list(parts)[i % 3]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.filter("doc_id < 180"))
    odd = spark.createDataFrame([(1000, None, "aa", None, "x"), (1001, "123 !!", "aa", None, "x"), (1002, "", None, None, "x")], SCHEMA)
    found = {r.doc_id: r for r in language_id.predict(docs.filter("doc_id >= 180").union(odd), model).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k, *_ in rows if i >= 180]) > 0.95
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    with pytest.raises(ValueError):
        language_id.train(docs.limit(0))
