import random

import corpus_pipeline
from cartlane.llm.storage import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, row int, number int"


def test_each_stage_takes_effect(spark, scratch):
    """Invented documents: clean, toxic, near copies, a shared passage and a benchmark item."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    texts = {i: text(rng.randrange(5, 200)) for i in range(300)}
    toxic = [i for i in texts if i % 10 == 3]
    for i in toxic:
        texts[i] += " zonk grobul zonk"
    base, passage, item = text(120), text(40), text(20)
    texts |= {1000: base, 1001: base.replace(base.split()[60], "changed", 1), 1002: base}
    texts |= {1010: f"{text(30)} {passage} {text(30)}", 1011: f"{text(30)} {passage}é {text(30)}"}
    texts |= {1020: f"{text(50)} {item} {text(50)}", 1030: None, 1031: ""}
    rows = [(i, t, "en", None, len(t or ""), "c", 7, 9) for i, t in texts.items()]
    rows += [rows[0], (None, text(20), None, None, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, seen = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, scratch))
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != "byte_pairs":
            assert docs.schema == documents.schema
            assert docs.count() == len(seen[name]) + (name == "toxicity")  # a repeated row goes with the copies
    clean = set(texts) - set(toxic)
    assert set(seen["toxicity"]) == clean | {None}
    assert set(seen["near_duplicates"]) == (clean - {1001, 1002}) | {None}
    cut = seen["repeated_passages"]
    assert set(cut) == set(seen["near_duplicates"])
    assert passage in cut[1010].text and passage[5:60] not in cut[1011].text and cut[1011].n_chars == len(cut[1011].text)
    assert all(cut[i].text == texts[i] for i in clean if i < 300)
    assert set(seen["benchmark_leaks"]) == set(cut) - {1020}
    assert set(seen["byte_pairs"]) == set(cut) - {1020}

    assert corpus_pipeline.run(spark, scratch).count() == len(seen["byte_pairs"])
