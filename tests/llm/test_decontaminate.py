"""Benchmark passages in documents against a search for every window in every text."""

import random
import re
import string

from keyscout.llm import decontaminate
from keyscout.llm.decontaminate import WindowRule

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(decontaminate.WORDS, (text or "").translate(LOWER))


def plain(text, items, size):
    own, hit, found = words(text), set(), set()
    for key, item in items:
        w = words(item)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            window = w[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if key is None else str(key))
    return len(own), len(hit), sorted(found)


def check(spark, docs, items, rule):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", decontaminate.F.lit(1))
    result = decontaminate.find_benchmark(table, spark.createDataFrame(items, "item_id long, text string"), rule).collect()
    found = sorted((r.doc_id, r.n_words, sum(s["end"] - s["first"] for s in r.spans), r["items"]) for r in result)
    assert found == sorted((key, *plain(text, items, rule.words)) for key, text in docs)
    return found


def test_hits_match_a_plain_search(spark):
    draw = random.Random(7)
    some = ["the", "Ärger", "on", "a1", "x", "été", "IN", "of"]

    def text(n):
        return "".join(draw.choice(some) + draw.choice([" ", ", ", "\n", "-", "…" if draw.random() < 0.02 else " "]) for _ in range(n))

    items = [(i, text(draw.choice([3, 6, 9, 12, 14]))) for i in range(30)] + [(77, None), (78, " ,"), (None, text(7)), (5, text(12))]
    docs = []
    for i in range(150):
        body = text(draw.randint(0, 40))
        for _ in range(draw.choice([0, 1, 2, 3])):
            whole = draw.choice(items)[1] or ""
            at = draw.randint(0, 6)
            body += whole[at:].upper() + draw.choice([" ", "! ", text(2)])
        docs.append((i, body))
    docs += [(1000, None), (1001, ""), (3, docs[3][1]), (1002, docs[4][1] * 300)]
    found = check(spark, docs, items, WindowRule(words=6, shingle=3))
    assert 20 < sum(1 for row in found if row[2]) < len(docs)
    check(spark, docs, items, WindowRule())


def test_one_word_items_and_empty_tables(spark):
    check(spark, [(1, "go Went gone"), (2, "went-went")], [(9, "WENT"), (10, "gone went")], WindowRule())
    check(spark, [(1, "some text")], [(1, None)], WindowRule())
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decontaminate.find_benchmark(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
