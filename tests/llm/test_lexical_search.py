"""Ranked documents against scoring every document; all texts are made up."""

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import lexical_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in found)


def expected(docs, items, k):
    counts = {i: terms(t) for i, t in docs if i is not None and terms(t)}
    holding = Counter(t for c in counts.values() for t in c)
    documents, total = len(counts), sum(c.total() for c in counts.values())
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + (25 * c.total() * documents) // total
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in c}
            score = sum(n * weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, weights, k=n))

    docs = [prose(rng.randrange(1, 120)) for _ in range(900)]
    docs += [docs[5]] * 60 + [None, "", "!?", "W1 w1-W1", "Ünï 7", prose(250_000)]
    items = [(i, prose(rng.randrange(3, 40))) for i in range(30)]
    items += [(50, docs[5]), (51, None), (52, ""), (53, "unheard of"), (54, "ünï Ünï"), (55, prose(3000)), (56, "w1")]
    return [*enumerate(docs), (None, "w1 w2")], items


@pytest.mark.parametrize("part_terms", [lexical_search.PART_TERMS, 200])
def test_ranks_are_those_of_scoring_all(spark, texts, part_terms, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(lexical_search, "SAMPLE_ROWS", 100)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    found = lexical_search.search(lexical_search.build_index(table), spark.createDataFrame(items, "item_id long, text string"), 7, part_terms=part_terms)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 7)


def test_report_of_stored_tables(spark, texts, scratch):
    docs, items = texts
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, lexical_search.rank_documents(spark, scratch).collect()), key=str) == expected(docs, items, 20)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0][:50], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0


def test_documents_that_cannot_win_are_not_scored(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, f"topic{i % 50} " * (1 + i % 3) + " ".join(f"common{rng.randrange(5)}" for _ in range(20))) for i in range(3000)]
    index = lexical_search.build_index(spark.createDataFrame(rows, "doc_id long, text string")).toArrow()
    asked = lexical_search.build_index(spark.createDataFrame([(0, "topic7 common1")], "query long, text string"), doc_id="query")
    holding = Counter(t % 2**64 for row in index["terms"].to_pylist() for t in row)
    corpus = lexical_search.Corpus(index.num_rows, sum(index["n_terms"].to_pylist()))
    (group,) = lexical_search._groups(asked.withColumnRenamed("doc_id", "query").toArrow(), holding, corpus)
    scored, add = [], lexical_search._Best.add
    monkeypatch.setattr(lexical_search._Best, "add", lambda best, query, ids, scores: (scored.append(len(ids)), add(best, query, ids, scores)))

    def run(to_beat):
        scored.clear()
        shared = SimpleNamespace(value=[(group, np.array([to_beat]))])
        found = pa.Table.from_batches(lexical_search._search(shared, corpus, 5)(iter(index.to_batches())))
        return found["score"].to_pylist(), sum(scored)

    best, all_scored = run(0)
    again, few_scored = run(best[-1])
    assert again == best and few_scored <= 60 < all_scored
