import random

from pyspark.sql import functions as F

from cartlane.llm.toxicity import held_out, score_toxicity, train_toxicity


def corpus(count):
    """Invented texts; every fifth holds made-up insults that share a stem."""
    rng = random.Random(4)
    rows = []
    for i in range(count):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 200))]
        if i % 5 == 0:
            words[rng.randrange(len(words)) :] = [f"Grobul{rng.choice('abcdefgh')}", "zonk"]
        rows.append((i, " ".join(words), "s", 0.5))
    return rows


def test_held_out_accuracy(spark):
    documents = spark.createDataFrame(corpus(1500), "doc_id long, text string, toxic string, score double")
    labels = spark.range(0, 1500, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"), F.lit("x").alias("text"))
    model = train_toxicity(documents, labels)
    rows = score_toxicity(documents, model).where(held_out()).collect()
    assert len(rows) > 200
    wrong = sum((r.score >= 0.5) != (r.doc_id % 5 == 0) for r in rows)
    assert wrong <= 0.02 * len(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "zonk"), (3, "zonk " * 100000), (3, "zonk")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1), (3, 0), (9, 1)], "doc_id long, toxic int")
    scores = [r.score for r in score_toxicity(documents, train_toxicity(documents, labels)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert 0 <= score_toxicity(documents, train_toxicity(documents, labels)).first().score < 0.5
    assert score_toxicity(documents.limit(0), train_toxicity(documents.limit(0), labels)).collect() == []
