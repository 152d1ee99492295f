"""Runs, license notices and spelling variants against plain versions on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flatlens.llm import licenses, runs, spellings


def plain_runs(words, least_length=4):
    """Every stretch that keeps a period for four times or more, tried period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, kept in enumerate(same):
            if not kept:
                if i > start and i + period - start >= max(least_length, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_of_any_period(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 6)):
            part = draw.choices(range(letters), k=draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 40]))
            part = part * draw.randint(1, 4) + draw.choices(range(letters), k=draw.randint(0, 2))
            words += (part * draw.randint(1, 7))[draw.randint(0, 3) :]
        assert runs.find_runs(np.array(words)) == plain_runs(words)


def test_thue_morse_words_hold_no_run():
    words = np.array([i.bit_count() % 2 for i in range(1 << 14)])
    assert runs.find_runs(words) == []


@pytest.fixture(scope="module")
def texts():
    menu = "home news shop contact about us help "
    return [None, "", " \n", "a " * 5, "a " * 6, "start " + menu * 9 + "end", "a b " * 30_000, "a a a a b " * 7, menu * 4, menu * 3, "x" * 100_000]


def test_collapsed_texts(spark, texts, monkeypatch):
    rows = [(n, t, "other", 1) for n, t in enumerate([*texts, texts[5]])] + [(0, None, None, 2)]
    docs = spark.createDataFrame(rows, "id int, text string, runs string, words int")
    got = runs.collapse_runs(docs.coalesce(1), id_col="id").collect()
    assert len(got) == len(rows)
    for (n, text, *_), row in zip(rows, got):
        words = (text or "").split()
        found = plain_runs(words, 6) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert (row["id"], [tuple(r) for r in row["runs"]]) == (n, found)
        assert row["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert runs.collapse_runs(docs.limit(0), id_col="id").count() == 0


def test_texts_searched_together_stay_apart():
    texts = [["a"] * 3, ["a"] * 5, [], ["a", "b"] * 20, ["a", "b"] * 20]
    assert runs._searched(texts) == [[], [(0, 5, 1)], [], [(0, 40, 2)], [(0, 40, 2)]]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT\nLicense.", [("mit", 1, 5, 0)]),
        ("under teh MIT license", [("mit", 0, 4, 2)]),
        ("under the BIT license", []),
        ("the Apache Licence, version 2.0", [("apache-2", 1, 5, 1)]),
        ("Apache License, version 1.1", []),
        ("GNU General Public License version 3, not GNU Genral Public License version 2", [("gpl-3", 0, 6, 0), ("gpl-2", 7, 13, 1)]),
        ("CC-BY-NC cc by nc", [("cc-by-nc", 0, 3, 0), ("cc-by-nc", 3, 6, 0)]),
        ("éunder the mit license", [("mit", 0, 4, 1)]),
        ("accc by nc", []),
        ("", []),
        (None, []),
    ],
)
def test_license_notices(text, labels):
    count, found = licenses.Finder(licenses.NOTICES).find(text)
    assert [(n.label, n.start, n.end, n.edits) for n in found] == labels
    assert count == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))


def test_unchanged_notices_are_all_found():
    """Overlapping, doubled and nearly repeated notices hide no unchanged one."""
    draw = random.Random(4)
    finder = licenses.Finder([("a", "one two one two one two one"), ("b", "two one two"), ("c", "one one")])
    for _ in range(300):
        words = draw.choices(["one", "two", "twoo", "on"], [5, 5, 1, 1], k=40)
        found = {(n.notice, n.start) for n in finder.find(" ".join(words))[1] if not n.edits}
        phrases = [notice.split() for _, notice in finder.notices]
        assert found == {(" ".join(p), i) for p in phrases for i in range(40) if words[i : i + len(p)] == p}


def test_license_table(spark):
    docs = spark.createDataFrame([(1, "x " * 50_000 + "cc by nc", "n"), (1, None, None), (None, "-", "n")], "doc_id int, text string, notices string")
    assert [(r["doc_id"], r["n_words"], len(r["notices"])) for r in licenses.license_notices(docs.coalesce(1)).collect()] == [(1, 50_003, 1), (1, 0, 0), (None, 0, 0)]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_variants(spark):
    draw = random.Random(9)
    stems = ["harbour", "harbor", "colour", "elephant", "überall", "çédille", "aaaaaa", "ababab"]
    made = []
    for _ in range(2500):
        word = draw.choice(stems)
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2, 3])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "", "a", "b", "é", "ÿ", word[at] * 2]) + word[at + 1 :] or "a"
        made.append(word.title() if draw.random() < 0.2 and word.isascii() else word)
    texts = [None, "", "12 €", *(", ".join(made[i : i + 50]) for i in range(0, len(made), 50))]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    forms = {w: f if f and words[f] >= 2 * words[w] else None for w, f in forms.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    want = {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}
    assert len(want) > 100 and any(r[1] not in (None, r[2]) for r in want)
    docs = spark.createDataFrame([(t, "clash", n) for n, t in enumerate(texts)], "text string, word string, n int").repartition(3)
    assert sorted(map(repr, spellings.spelling_variants(docs).collect())) == sorted(repr(r) for r in map(lambda r: spark_row(*r), want))
    assert spellings.spelling_variants(docs.limit(0)).count() == 0


def spark_row(*values):
    from pyspark.sql import Row

    return Row("word", "form", "root", "n", "n_near", "form_n")(*values)
