"""What tasks hold and shuffle at once, on texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flatlens.llm import suffix_tree, tokens
from flatlens.llm.words import WordMemory


def test_run_counts_are_passed_on_in_pieces(monkeypatch):
    """A task that holds few runs at once, and sends fewer, still counts every run."""
    monkeypatch.setattr(suffix_tree, "TOGETHER", 10)
    monkeypatch.setattr(suffix_tree, "HELD", 60)
    monkeypatch.setattr(suffix_tree, "SENT", 25)
    draw = random.Random(3)
    texts = [draw.choices("abcdefgh", k=draw.randrange(12)) for _ in range(200)]
    batches = [pa.RecordBatch.from_arrays([pa.array([" ".join(t) for t in texts[k : k + 70]])], ["text"]) for k in range(0, 200, 70)]
    sent = [*suffix_tree.run_counts(iter(batches), 1, None)]
    assert len(sent) > 4 and max(b.num_rows for b in sent) <= 25
    found = Counter()
    for batch in sent:
        for key, n in zip(batch["key"].to_pylist(), batch["n"].to_pylist()):
            found[key] += n
    pairs = Counter(pair for t in texts for pair in zip(["\n", *t], [*t, "\n"]))
    assert sorted(found.values()) == sorted(pairs.values())


def test_texts_are_split_a_few_at_a_time():
    """No more texts are taken than are looked up together."""
    taken = []
    texts = ([taken.append(i) or "word"] for i in range(100))
    rows = WordMemory(lambda words: np.ones((len(words), 1))).rows(texts, together=10)
    next(rows)
    assert len(taken) == 10
    assert len([*rows]) == 99


def test_runs_are_looked_up_before_the_result_is_read(spark):
    """The result is put together from sums per text, so reading it shuffles no runs."""
    docs = spark.createDataFrame([(i, f"sun moon {i % 3} river") for i in range(30)], "doc_id bigint, text string")
    scores = suffix_tree.score_texts(docs, F.lit(True))
    assert scores.count() == 30
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "rare_score" in plan


def test_runs_are_put_into_filters_and_looked_up_without_a_row_for_each(spark):
    """Filters and look-ups shuffle packed hashes, in as many groups as asked for, and find every value."""
    draw = random.Random(4)
    keys = [draw.randrange(-(1 << 63), 1 << 63) for _ in range(3000)]
    values = spark.createDataFrame([(k, 1.0, 2.0, 0.5, float(n)) for n, k in enumerate(keys)], ["key", *suffix_tree.SUMS]).repartition(3)
    hashes = np.array(keys).view(np.uint64)
    with suffix_tree.shuffles_removed(spark):
        bits = suffix_tree.listed(values)
    assert len(suffix_tree.where_listed(bits, hashes, np.ones(len(keys), bool))) == len(keys)
    assert len(suffix_tree.where_listed(bits, hashes + np.uint64(1), np.ones(len(keys), bool))) < len(keys) / 10
    asked = [draw.choices(range(len(keys)), k=n % 7) for n in range(200)]
    rows = [(n, np.array([keys[i] for i in a] + [n], np.int64).tobytes()) for n, a in enumerate(asked)]
    scored, sums = spark.createDataFrame(rows, "row bigint, runs binary"), Counter()
    for part in range(suffix_tree.PARTS):
        found = suffix_tree.rare_values(scored, values, part, 5)
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
        for r in found.collect():
            sums[r["row"]] += r["known"]
    assert sums == Counter({n: float(sum(a)) for n, a in enumerate(asked) if a})
    assert suffix_tree.rare_values(scored.where("row = 0"), values, 0, 5).collect() == []


def test_sums_of_many_texts_are_shuffled_in_few_rows():
    """What a group of runs adds to thousands of texts is packed, so the shuffled rows don't grow with the texts."""
    groups, height = 3, 1 + len(suffix_tree.SUMS)
    keys, rows = np.arange(10, dtype=np.uint64), np.arange(5000, dtype=np.uint64)
    values = np.vstack([keys, np.ones((height - 1, 10)).view(np.uint64)])
    packed = lambda found: pa.table({"numbers": pa.array([found.tobytes()], pa.binary())})
    found = suffix_tree.look_up(packed(np.stack([rows % 20, rows // 2])), packed(values), groups)
    assert found.num_rows == groups
    sums = suffix_tree.from_groups(found["numbers"], height)
    got = dict(zip(sums[0].tolist(), sums[1].view(np.float64).tolist()))
    assert got == Counter(r // 2 for r in range(5000) if r % 20 < 10)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_repeated_runs_are_counted_without_shuffling_a_row_for_each(spark, depth):
    """Runs are shuffled in packed groups, also those after a frequent context, and every repeated one is counted."""
    draw = random.Random(8)
    texts = [["the", *draw.choices(["sun", "moon", "river", "x" * 40, "the"], k=draw.randrange(9))] for _ in range(300)]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string").repartition(3)
    every = np.full(1 << 17, 255, np.uint8)
    word, lengths = next(suffix_tree.tokens(pa.array(["the"])))
    often = np.sort(word[1:2])
    found = suffix_tree.count_runs(docs, depth, every, often, 4)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = Counter(tuple(t[k : k + depth + 1]) for t in (["\n", *t, "\n"] for t in texts) for k in range(len(t) - depth))
    want = {run: n for run, n in want.items() if n > 1}
    rows = found.collect()
    assert sorted(r["n"] for r in rows) == sorted(want.values())
    assert len({r["key"] for r in rows}) == len(want)
    assert Counter(Counter(r["context"] for r in rows).values()) == Counter(Counter(run[:-1] for run in want).values())
    assert Counter(Counter(r["shorter"] for r in rows).values()) == Counter(Counter(run[1:] for run in want).values())


def test_words_are_told_apart_whatever_their_length():
    """Hashes are equal for the same word in either case, and only then, also for words of more than eight and 32 bytes."""
    words = [b"x" * n for n in range(1, 70)] + [b"a", b"a\0", b"\0a", b"@", b"`", b"[", b"{", "é".encode(), "É".encode()]
    (word, lengths), (upper, _) = (next(suffix_tree.tokens(pa.array([b" \t".join(w), None]))) for w in (words, [w.upper() for w in words]))
    assert lengths.tolist() == [len(words) + 2, 2]
    assert len(set(word.tolist())) == len(words) + 1
    assert (word == upper).all()


def test_last_word_of_two(spark):
    """The second of two words is told from the hashes of both and of the first."""
    word = np.random.default_rng(6).integers(0, 1 << 64, 50, np.uint64)
    _, (pair, inside) = suffix_tree.runs(word, np.array([50]), 2)
    found = [*zip(*(c[inside].view(np.int64).tolist() for c in (pair, np.roll(word, 1), word)))]
    told = spark.createDataFrame(found, "pair bigint, first bigint, second bigint").where(suffix_tree.last_word("pair", "first") == F.col("second"))
    assert told.count() == len(found) == 49


def test_few_words_are_with_the_tokenizer_at_once():
    """New words go to the tokenizer in small parts, and get the ids that it gives to the whole text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.TextEncoder(f.read())
    sizes = []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    whole = encoder.tokenizer
    encoder.model, encoder.tokenizer = Watched(encoder.model), Watched(whole)
    draw = random.Random(5)
    texts = [" ".join(f"{''.join(draw.choices('abcdeé', k=5))} x{draw.randrange(9999)}" for _ in range(300)) for _ in range(4)]
    want = [np.array([*whole.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]
    assert encoder.encode(pa.array(texts)) == encoder.encode(pa.array(texts)) == want
    assert sum(sizes) > 1000 and max(sizes) <= 200
