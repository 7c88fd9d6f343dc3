"""Removals in all filter orders equal filters applied one after another."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cartlane.llm.filter_audit import AUDIT, audit_filters

DOCUMENTS = "doc_id long, text string, lang string, fails string, good string"
LONG = " ".join(f"word{i}" for i in range(250))
#: Made-up texts, each of which fails other filters.
TEXTS = [LONG, LONG + " $5", "short text", "same same same same", "ALL CAPITALS " * 120, "", None, LONG + " x" * 400, "A|B", " \t\n ", "é ß " * 30]


def failures(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": repeated,
    }


def one_by_one(documents, labels):
    seen, parts = set(), {}
    for doc_id, text, lang in sorted(documents, key=lambda row: row[0]):
        text = text or ""
        parts.setdefault(lang or "", []).append((failures(text, text in seen), *labels.get(doc_id, (0, 0))))
        seen.add(text)
    out = {}
    for part, rows in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if row[0][name]]
                left = [row for row in left if not row[0][name]]
                removed_by[name] += len(gone)
                failing = sum(row[0][name] for row in rows)
                only = sum(row[0][name] and sum(row[0].values()) == 1 for row in rows)
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), only, sum(row[1] == 1 for row in gone), sum(row[2] == 1 for row in gone))
        for key in out:
            if key[0] == part:
                out[key] += (removed_by[key[1][key[2] - 1]],)
    return out


def test_equals_filters_applied_one_by_one(spark):
    documents = [(i, TEXTS[i * 7 % len(TEXTS)], ["en", "de", None, ""][i // 3 % 4]) for i in range(60)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    docs = spark.createDataFrame(documents, "doc_id long, text string, lang string").withColumns({"fails": F.lit("x"), "good": F.lit("x"), "part": F.lit(1)})
    marked = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()] + [(None, 1, 1, "x"), (1, None, None, "x")], "doc_id long, quality int, toxic int, lang string")
    found = {tuple(row[:3]): tuple(row[3:]) for row in audit_filters(docs.repartition(5), marked).collect()}
    assert found == one_by_one(documents, labels)
    assert len(found) == 3 * 120 * 5


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, LONG, "en"), (1, LONG, "en"), (None, LONG, "en"), (None, "other", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()
    assert {(row.part, row.kept, row.removed) for row in rows} == {("en", 1, 2), ("", 1, 0)}


@pytest.mark.parametrize("labelled", [True, False])
def test_without_documents(spark, labelled):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 1)] if labelled else [], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels)
    assert found.collect() == []
    assert found.columns == [column.split()[0] for column in AUDIT.split(", ")]
