import random
import re
import textwrap

from cartlane.llm.jobs import license_notices
from cartlane.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def wrapped(lines, notice):
    """First line and share of each run of lines that holds more of a notice than any fewer of them."""
    there, size = set(words(notice)), 2 * len(words(notice))
    begins = [sum(map(len, lines[:i])) for i in range(len(lines) + 1)]
    own = [w for line in lines for w in line]
    held = {(i, i): len(there & set(line)) for i, line in enumerate(lines)}
    for n in range(1, len(lines)):
        for a in range(len(lines) - n):
            b = a + n
            fewer = max(held[a + 1, b], held[a, b - 1])
            spans = [own[i : min(i + size, begins[b + 1])] for i in range(begins[a], begins[a + 1]) if i + size > begins[b]]
            held[a, b] = max([fewer, *(len(there & set(s)) for s in spans if all(lines[a : b + 1]))])
            if held[a, b] > fewer and held[a, b] / len(there) >= 0.8:
                yield a, held[a, b] / len(there)


def brute_force(doc_id, text):
    """Every phrase at every word, and every line and run of lines against every notice."""
    own = words(text)
    places = [(i, label) for phrase, label in PHRASES for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    found, at = [], 0
    for line in (text or "").split("\n"):
        for notice, label in NOTICES:
            there = set(words(notice))
            share = len(there & set(words(line))) / len(there)
            if share >= 0.8:
                found.append((label, at, share))
        at += len(words(line))
    lines = [words(line) for line in (text or "").split("\n")]
    found += [(label, sum(map(len, lines[:a])), share) for notice, label in NOTICES for a, share in wrapped(lines, notice)]
    starts = [i for i, _ in places]
    return (doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}), sorted(found))


def scanned(spark, rows):
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, notices string, labels int")).collect()
    return sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, sorted(tuple(n) for n in r.notices)) for r in found), key=str)


def test_equals_brute_force(spark):
    """Invented texts with shortened, reordered and joined notices."""
    rng = random.Random(9)
    rows = []
    for i in range(200):
        lines = []
        for _ in range(rng.randrange(6)):
            line = rng.choice([*NOTICES, *PHRASES])[0].split()
            line = [w for w in line if rng.random() < 0.93] + [f"x{rng.randrange(9)}" for _ in range(rng.randrange(4))]
            if rng.random() < 0.3:
                rng.shuffle(line)
            lines.append(" ".join(line))
        rows.append((i, rng.choice(["\n", " ", "\n\n"]).join(lines), "n", 1))
    rows += [(1, None, None, None), (None, "", "n", 1), (2, "All rights. RESERVED cc-by", "n", 1), (3, "the license " * 50000 + "cc by", "n", 1), rows[5]]
    assert scanned(spark, rows) == sorted((brute_force(*r[:2]) for r in rows), key=str)


def test_wrapped_notices(spark):
    """Every notice is found whole at any width, also in comments and beside other text, but not across an empty line."""
    rows, expected = [], {}
    for notice, label in NOTICES:
        for width in (20, 40, 80):
            for sign in ("", "# ", "rem "):
                lines = textwrap.wrap(notice, width)
                rows.append((len(rows), "\n".join(sign + line for line in ["Some code.", *lines, "More of it."]), "n", 1))
                expected[rows[-1][0]] = label
    found = {r[0]: r[-1] for r in scanned(spark, rows)}
    assert all((label, 1.0) in {(n[0], n[2]) for n in found[i]} for i, label in expected.items())
    assert scanned(spark, [(1, "Released under\n\nthe MIT License", "n", 1)])[0][-1] == []


def test_spread_of_wrapped_notices(spark):
    """A notice with a long remark inside it is found only if its words may lie that far apart."""
    text = "Released under\n" + "a remark in between\n" * 300 + "the MIT License"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [scan_licenses(table, spread=s).first().notice_labels for s in (2, 300, None)] == [[], ["mit"], ["mit"]]


def test_labels_of_similar_notices(spark):
    """Words that resemble several notices are labelled by the closest; notices beside each other all count."""
    expected = {
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc", "cc-by-sa"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": ["cc-by", "cc-by-nc"],
        "This work is licensed under the GNU General Public License.": ["gpl"],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0"],
        "This work is licensed under the GNU General Public License, version\n3.": ["gpl-3.0"],
        "Released under the Apache License, Version 2.0.": ["apache-2.0"],
        "Released under the MIT License. Images: licensed under CC BY-SA 4.0.": ["cc-by-sa", "mit"],
        "Nothing of the kind.": [],
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert {list(expected)[r.doc_id]: r.notice_labels for r in found} == expected


def test_job_labels_only_the_closest_notice(spark, scratch):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "This work is licensed under the GNU General Public License, version 2.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.labels for r in license_notices(spark, scratch).collect()} == {1: "cc-by,cc-by-nc", 2: "gpl,gpl-2.0"}


def test_empty_table(spark):
    assert scanned(spark, []) == []
