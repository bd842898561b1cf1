"""Periodic runs against a search of every start and period, on small texts made up here."""

import random
import re

from sparkmill.llm.periodic_runs import collapse_runs, run_digest

WORD = re.compile("[^\x20\x09-\x0D]+")


def runs_of(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                if not any(all(w[x] == w[x + p] for x in range(i, j + q - p)) for p in range(1, q)):
                    found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found)


def collapsed(w, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def looping_texts():
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "A a A a A a A a", "ü é　x y", "a b " * 3 + "a b a c"]
    for _ in range(150):
        words = draw.choices("ab", k=draw.randint(1, 60))
        for _ in range(draw.randint(0, 3)):
            unit = draw.choices("abc", k=draw.randint(1, 30))
            words += (unit * draw.randint(2, 7))[draw.randint(0, 5):] + draw.choices("abcd", k=draw.randint(0, 9))
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts + ["word " * 30_000, " ".join(map(str, range(300))) + " " + "x y z " * 5000]


def test_runs_match_a_search_of_every_period(spark):
    texts = looping_texts()
    rows = [(None if i % 7 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    got = {r["a.b"]: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-2]):
        words = WORD.findall(text or "")
        want = runs_of(words)
        assert [tuple(r) for r in got[i].runs] == want and got[i].doc_id == rows[i][0]
        assert got[i].collapsed == collapsed(words, want)
    assert [tuple(r) for r in got[len(texts) - 2].runs] == [(0, 30_000, 1)] and got[len(texts) - 2].collapsed == "word"
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(300, 15_000, 3)]


def test_digest_names_the_longest_run_and_old_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "b b b b b b a c a c a c a c x x x x x x x x", 5), (2, "one two", 6)],
                                 "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in run_digest(collapse_runs(docs)).collect()}
    assert found[1][1:6] == (3, 6, 8, 2, 4000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0
