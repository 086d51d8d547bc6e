"""Benchmark passages in documents against a word-by-word search; all texts are made up."""

import hashlib
import random
import re

import pytest

from shiftledger.llm import benchmark_overlap

WORDS = [a + b for a in ("ba", "ce", "di", "fo") for b in ("l", "mm", "no", "é", "7")]


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    found = {}
    for i, text in docs:
        w, hit, names = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(w) - size + 1):
                owners = windows.get(tuple(w[k : k + size]))
                if owners:
                    hit.update(range(k, k + size))
                    names |= {str(x) for x in owners if x is not None}
        found[i] = (len(w), hit, names)
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    items = [(i, prose(rng.choice([12, 25, 40]))) for i in range(12)]
    items += [(12, "Short One"), (13, "fobar"), (14, ""), (15, None), (15, prose(15)), (None, prose(14)), (16, "so " * 30), (17, items[0][1])]
    docs = [prose(rng.randrange(1, 80)) for _ in range(60)]
    for item, text in items:
        part = (text or "").split()
        docs.append(f"{prose(5)} {' '.join(part[1:12])}, {prose(20)} {' '.join(part).upper()}!{prose(9)}")
        docs.append(f"{' '.join(part[:9])} {prose(3)}")
    docs += [None, "", "...", "so " * 9, "so " * 50, "short", "one short-one", "fobar", docs[-3], prose(300_000) + " " + items[1][1]]
    return list(enumerate(docs)), items


@pytest.mark.parametrize("part_windows", [benchmark_overlap.PART_WINDOWS, 60])
def test_hits_are_those_of_a_search_word_by_word(spark, texts, part_windows):
    docs, items = texts
    table = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, hits string").repartition(3)
    found = benchmark_overlap.benchmark_hits(table, spark.createDataFrame(items, "item_id long, text string"), part_windows=part_windows)
    want = expected(docs, items)
    rows = found.collect()
    assert len(rows) == len(docs) and len(want[60][1]) > 0
    for r in rows:
        n, hit, names = want[r.doc_id]
        assert r.n_words == n and sorted(r.items) == sorted(names), r.doc_id
        assert {k for run in r.hits for k in range(run.begin, run.end)} == hit, r.doc_id
        assert all(a.end < b.begin for a, b in zip(r.hits, r.hits[1:]))


def test_report_of_stored_tables(spark, texts, scratch):
    docs, items = texts
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    want = expected(docs, items)
    for r in benchmark_overlap.contaminated_documents(spark, scratch).collect():
        n, hit, names = want[r.doc_id]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, len(hit), len(names), digest, bool(hit))


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0][:5], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert benchmark_overlap.benchmark_hits(docs.limit(0), items).count() == 0
    assert all(r.hits == [] and r.items == [] for r in benchmark_overlap.benchmark_hits(docs, items.limit(0)).collect())
