"""The corpus operators against plain versions on small texts, odd rows included.

All texts, addresses, card and account numbers here are made up for the tests.
"""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatlens.llm import decontamination, exact, hosts, language, packing, pii, repeats, simhash, suffix_tree, token_files
from flatlens.llm.components import connected_components
from flatlens.llm.tokens import TextEncoder, text_encoder, tokenizer_file

WORDS = "the of and sun moon river stone 12 bridge Über, été kilo&meter".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, empty, blank, missing and very long ones."""
    draw = random.Random(7)
    made = [" ".join(draw.choices(WORDS, k=draw.choice([1, 3, 12, 60]))) for _ in range(40)]
    made += [made[5], made[5].replace(" ", "\n\t"), f"{made[3]} {made[9]}", made[9] + " end", made[9] + " fin"]
    return [None, "", " \n", "x" * 50_000, "a " * 3000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fp string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)], ids=["md5", "colliding"])
def test_exact_duplicates(docs, texts, digest):
    plain = [" ".join(["", *(t or "").split(), ""][not (t or " ")[0].isspace() : None if (t or " ")[-1].isspace() else -1]) if t else "" for t in texts]
    got = by_id(exact.duplicate_groups(docs, digest=digest))
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same[0], len(same), i == same[0])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(9, i) for i in range(10, 20)] + [(3, 3), (9, 10)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 20 for i in range(20, 41)}, **{i: 9 for i in range(9, 20)}}


@pytest.mark.parametrize("bucket_limit", [2000, 2])
def test_near_duplicates_miss_no_pair(docs, texts, bucket_limit):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 2]) for i in range(max(1, len(words) - 1))] if words else []
        votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
        return sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))

    prints = [plain(t) for t in texts]
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs, 2, 4, bucket_limit=bucket_limit))
    assert [(got[i]["fingerprint"], got[i]["component_id"]) for i in range(len(texts))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]


def test_repeated_passages(docs, texts):
    window = 10
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    got = by_id(repeats.remove_repeats(docs, window))
    for n, words in enumerate(split):
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        assert (got[n]["n_words"], got[n]["n_removed"]) == (len(words), len(gone))
        assert got[n]["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_token_files_and_packing_keep_every_id(spark, docs, texts, scratch):
    encode = Tokenizer.from_file(TOKENIZER).encode
    want = [b"".join(i.to_bytes(4, "little") for i in [*encode(t or "", add_special_tokens=False).ids, 2]) for t in texts]
    tokenizer = tokenizer_file(spark, TOKENIZER)
    for bits in (False, True):
        path = f"{scratch}/{bits}"
        token_files.write_token_files(docs, path, tokenizer, bits=bits, chunk_tokens=100)
        read, start = by_id(token_files.read_token_files(spark, path)), 0
        for i, ids in enumerate(want):
            assert (read[i]["start"], bytes(read[i]["ids"])) == (start, ids)
            start += len(ids) // 4
    pieces = sorted(packing.pack(docs, tokenizer, 64, 4).collect(), key=lambda r: (r["doc_id"], r["start"]))
    assert [b"".join(bytes(p["ids"]) for p in pieces if p["doc_id"] == i) for i in range(len(want))] == want
    sizes = Counter()
    for p in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert p["offset"] == sizes[p["sequence_id"]]
        sizes[p["sequence_id"]] += len(p["ids"]) // 4
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


@pytest.mark.parametrize("limit", [800_000, 8])
def test_words_are_encoded_once(texts, limit):
    """A process's tasks share one encoder, which asks the tokenizer only for words that it doesn't remember."""
    with open(TOKENIZER, encoding="utf-8") as f:
        content = f.read()
    assert text_encoder(content) is text_encoder(content)
    encoder, plain = TextEncoder(content, limit), Tokenizer.from_str(content)
    odd = [*texts, "Straße ÀÉÎ÷× don't a.b, ÿ!? x\u0301 İI 12,5 ... \u00a0a\u2003b \x1c \x85", "sun\u200b moon</w> [x] <s>"]
    want = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in odd]
    assert encoder.encode(pa.array(odd)) == want
    encoded = []
    for known in (encoder.letters, encoder.others):
        known.compute = lambda words, compute=known.compute: encoded.append(words) or compute(words)
    assert encoder.encode(pa.array(odd[::-1])) == want[::-1]
    assert bool(encoded) == (limit == 8)
    assert encoder.encode(pa.array([], pa.string())) == []


def test_scores(spark):
    """Held-out texts with unseen words are likelier than under single word counts, which match a plain version."""
    draw = random.Random(5)
    made = lambda: "".join(draw.choices(["ka", "to", "mi", "ren", "sul"], k=draw.choice([1, 1, 2, 3, 4])))
    rows = [(i, " ".join(made() for _ in range(40))) for i in range(60)] + [(60, None), (61, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = by_id(suffix_tree.score_texts(docs, F.col("doc_id") % 2 == 0, common_share=0.01))
    tokens = {i: [*(t or "").split(), "\n"] for i, t in rows}
    seen = Counter(w for i, words in tokens.items() if i % 2 == 0 for w in words)
    room = seen.total() + 0.5 * (len(seen) + 1)
    for i, words in tokens.items():
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / room) for w in words))
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in seen for w in words), seen.total())
    held_out = [r for i, r in got.items() if i % 2]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


class PlainTree:
    """The suffix tree over words, straight from its definition; None is any word never seen."""

    def __init__(self, texts, least_count, least_gain=20):
        self.after = {}
        for t in texts:
            for i in range(1, len(t)):
                for d in range(min(i, suffix_tree.DEEPEST) + 1):
                    self.after.setdefault(t[i - d : i], Counter())[t[i]] += 1
        self.words, self.kept = [*self.after[()], None], {()}
        for context in sorted(self.after, key=len)[1:]:
            total = self.after[context].total()
            if total >= least_count:
                self.kept.add(context)
                new, old = ([self.chance(c, w) for w in self.words] for c in (context, context[1:]))
                if total * sum(p * math.log(p / q) for p, q in zip(new, old)) < least_gain:
                    self.kept.remove(context)

    def chance(self, context, word):
        after = self.after.get(context, Counter())
        total = after.total()
        if not context:
            once = sum(n == 1 for n in after.values()) or 1
            return (after[word] or once) / (total + once)
        if context not in self.kept:
            return self.chance(context[1:], word)
        if after[word] > 1:
            return (after[word] - 1) / total
        repeated = [w for w, n in after.items() if n > 1]
        return len(after) / total * self.chance(context[1:], word) / (1 - sum(self.chance(context[1:], w) for w in repeated))


@pytest.mark.parametrize("common_share", [1e-6, 0.02, 1])
def test_suffix_tree_is_a_distribution(spark, common_share):
    """Scores are those of the plain tree, whose chances add up to 1 after every context."""
    draw = random.Random(11)
    phrases = ["the sun and the moon", "a river of stone", "the moon of stone", "sun and river", "the rare"]
    made = [" ".join(draw.choices([*phrases, f"new{i}"], k=8)) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(3)
    tokens = [("\n", *t.split(), "\n") for t in made]
    tree = PlainTree(tokens[::3] + tokens[1::3], 10)
    assert {len(c) for c in tree.kept} >= {0, 1, 2}
    assert all(sum(tree.chance(c, w) for w in tree.words) == pytest.approx(1) for c in tree.kept)
    got = by_id(suffix_tree.score_texts(docs, F.col("doc_id") % 3 < 2, common_share=common_share, least_count=10))
    for n, t in enumerate(tokens):
        t = [w if w in tree.words else None for w in t]
        want = sum(math.log10(tree.chance(tuple(t[max(0, i - suffix_tree.DEEPEST) : i]), t[i])) for i in range(1, len(t)))
        assert got[n]["score"] == pytest.approx(want)


def test_word_order_counts(spark):
    """A text is likelier than the same words in another order."""
    rows = [(i, "the sun shines and the moon follows " * 5) for i in range(20)] + [(20, "moon the follows the and shines sun " * 5)]
    got = by_id(suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 10))
    assert got[19]["base_score"] == pytest.approx(got[20]["base_score"])
    assert got[19]["score"] > got[20]["score"] + 10


def test_language(spark):
    samples = {"en": "the quick brown fox jumps over the lazy dog and the cat", "de": "der schnelle braune fuchs springt über den faulen hund und die katze"}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(samples[lang].split(), k=9)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    labelled = spark.createDataFrame([*rows, (90, None, "en"), (91, "x", None)], "doc_id bigint, text string, lang string")
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    languages, chance = language.fit(labelled, pieces)
    asked = spark.createDataFrame([("The DOG and the fox",), ("über die katze",), ("12 ½ ² Ⅷ !",), (None,), ("",)], "t string")
    got = [r[0]["lang_pred"] for r in asked.coalesce(1).select(language.detect(F.col("t"), languages, pieces, chance, spark)).collect()]
    assert got == ["en", "de", "und", "und", "und"]


def test_all_segmentations_count():
    """A word's score sums every way to cut it into pieces, long pieces included; vowel signs belong to words."""
    listed = ["▁", "▁inter", "inter", "n", "a", "national", "nation", "internationalisation", "al", "isation", "▁internationalis"]
    pieces, draw = language.Pieces(listed), np.random.default_rng(1)
    chance = draw.random((pieces.size, 2)) / 10

    def plain(rest):
        if not rest:
            return np.ones(2)
        total = np.zeros(2) if rest[0] in listed else chance[0] * plain(rest[1:])
        return total + sum(chance[i + 1] * plain(rest[len(p) :]) for i, p in enumerate(listed) if rest.startswith(p))

    words = ["internationalisation", "na", "xnationx"]
    assert np.allclose(language.Lattice(words, pieces).score(chance), [np.log(plain(f"▁{w}")) for w in words])
    assert language.LETTERS.findall("हिन्दी ½") == ["हिन्दी"]


def test_personal_data():
    text = "Mail a.b@c.example.org, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999, iban GB82 WEST 1234 5698 7654 32 x"
    assert [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert not pii.find_spans("078-05-1120") and pii.find_spans("SSN: 078-05-1120")[0].kind == "ssn"
    assert pii.find_spans(None) == pii.find_spans("1" * 200_000) == pii.find_spans("a" * 200_000) == []


@pytest.mark.parametrize("before", ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "AB12 CODE", "XX00 " * 3 + "A1"])
def test_account_number_after_another(before):
    """A valid number is found right after a valid one, a wrong one or other capitals and digits."""
    text = f"{before} DE89 3704 0044 0532 0130 00"
    found = [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"]
    assert found == [before] * before.startswith("GB82") + ["DE89 3704 0044 0532 0130 00"]


def test_reparameterised_questions(spark):
    question = "A train travels 60 km in 2 hours and then 60 km more so how far is it from home"
    asked = [question, question.replace("60", "75").replace("2", "3"), question.replace("60", "75", 1), "A train is late", None]
    docs = spark.createDataFrame([(i, t and f"Before that. {t} After.") for i, t in enumerate(asked)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, question), (2, None)], "item_id bigint, text string")
    assert sorted(r["doc_id"] for r in decontamination.contaminated(docs, items).collect()) == [0, 1]


def held(spark, question, texts):
    """Which of the texts hold the question."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, question)], "item_id bigint, text string"))
    return sorted(r["doc_id"] for r in found.collect())


def test_questions_asked_several_times(spark):
    """Values have to fit together where the question is asked, not in the whole text."""
    question = "If he has 3 apples and buys 4 pears and then eats 3 plums how many are left"
    asked = lambda a, b, c: f"If he has {a} apples and buys {b} pears and then eats {c} plums how many are left"
    texts = [f"{question}? {asked(5, 6, 5)}?", f"{asked(7, 8, 7)}? Well. {asked(5, 6, 5)}?", f"{asked(7, 8, 9)}? Well. {asked(5, 6, 4)}?"]
    assert held(spark, question, texts) == [0, 1]
    series = "What comes next: 2, 4, 6, 8, 10, 12, 14"
    assert held(spark, series, [series, series.replace("1", "3")]) == [0, 1]


def test_short_and_edited_questions(spark):
    """A question of few words is found inside a long text, and no single changed word hides a longer one."""
    filler = "nothing of interest here " * 300
    assert held(spark, "Who painted Guernica first", [f"{filler} who painted guernica first? {filler}", filler, "who painted", None, ""]) == [0]
    question = "which planet of the solar system has the longest day and why does it turn so slowly around its axis"
    words = question.split()
    edited = [" ".join([*words[:k], *new, *words[k + 1 :]]) for k in range(len(words)) for new in (["changed"], [], [words[k], "added"])]
    other = " ".join(words[:10]) + " " + "but this asks about something else entirely so leave it be"
    texts = [*(f"{filler} {t} {filler}" for t in edited), other, filler]
    assert held(spark, question, texts) == list(range(len(edited)))


def test_an_opening_that_thousands_of_questions_share(spark):
    opening = "which of the following statements is true about the"
    draw = random.Random(1)
    rest = [" ".join(draw.choices(["lake", "tower", "bridge", "theory", "river", "storm", "engine", "poem"], k=12)) for _ in range(3000)]
    items = spark.createDataFrame([(i, f"{opening} {r}") for i, r in enumerate(rest)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, f"{opening} {rest[i]}" if i < 5 else f"{opening} weather number {i}") for i in range(500)], "doc_id bigint, text string")
    found = decontamination.contaminated(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(i, i) for i in range(5)}
    assert {r["doc_id"] for r in found.collect()} == set(range(5))


def test_questions_with_names(spark):
    """Neither capitals, nor white space, nor the length of a name hide a question."""
    question = "On the way home from school Tom gave every friend a red apple and kept one"
    texts = [question.replace(" Tom", "\n Tom"), question.lower(), question.upper(), question.title(), question.replace("Tom", "Mary Ann Lee"), "On the way home Tom slept"]
    assert held(spark, question, texts) == [0, 1, 2, 3, 4]


def test_urls(spark):
    link = '<a href="https://bad.org/en/">x</a>'
    pages = [("http://bad.org/es/1", ""), ("https://Linker.ORG/a?b", link), ("https://far.org", None), (None, link), ("http://www.good.com/#x", "")]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    rules = [("org", "/es/", "block"), ("com", "/", "allow"), ("good.com", "/x", "block")]
    got = {r["page_id"]: tuple(r)[1:] for r in hosts.judge_urls(df, rules).collect()}
    assert got == {
        0: ("bad.org", "/es/1", "org/es/", "block"), 1: ("linker.org", "/a", None, "block"), 2: ("far.org", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("www.good.com", "/", "com/", "allow"),
    }


def test_empty_tables(spark, empty, scratch):
    tokenizer = tokenizer_file(spark, TOKENIZER)
    token_files.write_token_files(empty, f"{scratch}/ids", tokenizer)
    results = [
        exact.drop_duplicates(empty), simhash.near_duplicates(empty, 4, 4), repeats.remove_repeats(empty, 35),
        packing.pack(empty, tokenizer), suffix_tree.score_texts(empty, F.lit(True)), token_files.read_token_files(spark, f"{scratch}/ids"),
    ]
    assert [df.count() for df in results] == [0] * len(results)
