"""Scores are checked by held-out accuracy on texts made up for the test; its "toxic" words are invented."""

import random

from conftest import prose

from kpiforge.llm.toxicity import score, train


def test_held_out_accuracy(spark, documents_of):
    rng, rows, labels = random.Random(10), [], []
    for i in range(1200):
        toxic = i % 4 == 0
        words = prose(rng, rng.randrange(5, 80), 300).split()
        if toxic:
            for _ in range(1 + len(words) // 20):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblox", "Snarkwit", "blithergob"]))
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents_of(rows)
    model = train(docs, spark.createDataFrame(labels[:800], "doc_id long, label int"))
    scored = {r["doc_id"]: r["toxicity"] for r in score(docs, model).collect()}
    right = sum((scored[i] >= 0.5) == bool(label) for i, label in labels[800:])
    assert right >= 0.97 * 400


def test_odd_rows_one_class_and_empty_tables(spark, documents_of, odd_rows):
    docs = documents_of([*odd_rows, (None, "no id", "a")])
    schema = "doc_id long, label int"
    for labels in ([], [(8, 1), (4, 1)], [(8, 1), (8, 0), (5, 0), (None, 1), (9, None)]):
        scored = score(docs, train(docs, spark.createDataFrame(labels, schema), min_texts=1), "label")
        assert scored.columns == docs.columns
        assert all(0 <= r["label"] <= 1 for r in scored.collect())
    empty = documents_of([])
    assert score(empty, train(empty, spark.createDataFrame([], schema))).count() == 0
