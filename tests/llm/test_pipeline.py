"""All stages of the corpus pipeline over small tables made up for the test."""

import random
from collections import Counter

import corpus_pipeline
from flatlens.llm import exact


def test_stages_keep_one_of_each_text(spark, scratch):
    draw = random.Random(12)
    prose = lambda: " ".join(draw.choices("the river runs past old mills and quiet towns while clouds gather over green hills".split(), k=80))
    question = "how many bridges cross the wide river between the old mill and the harbour town"
    base, near = prose(), prose()
    texts = [
        (1, base, "en"), (1, base, "en"), (2, f" {base}".replace(" ", "\n").strip(), "en"), (3, near, "en"), (4, near + " end", None),
        (5, f"{prose()} {question} {prose()}", "en"), (6, prose(), None), (7, "123 ½ !", "en"), (8, None, "en"), (9, "", None), (10, prose(), "en"),
    ]
    rows = [(i, t, lang, "web", len(t or ""), "mine") for i, t, lang in texts]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, detected string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = corpus_pipeline.queries.table(spark, scratch, "documents")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        left.append(Counter(r["doc_id"] for r in docs.collect()))
    assert {8, 9}.isdisjoint(left[0]) and left[0][1] == 2 and set(left[0]) >= {1, 2, 3, 4, 5, 6, 10}
    assert left[1] == left[0] - Counter([1, 2])
    assert left[3][5] == 0 and left[3][1] == left[3][6] == left[3][10] == 1 and left[3][3] == 1
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert kept[6]["lang"] == "en" and {r["detected"] for r in kept.values()} == {"mine"}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept)


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a b", 1), (1, "a b", 2), (1, "c", 3), (2, "a  b", 4), (None, "a b", 5), (None, "a b", 6), (3, None, 7), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(3)
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in exact.drop_duplicates(docs).collect())
    assert got == [(0, "a b"), (0, "a b"), (1, "a b"), (1, "c"), (3, "")]
