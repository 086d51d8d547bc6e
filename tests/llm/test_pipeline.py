"""Every stage of the corpus pipeline on a small table with odd rows and clashing column names; all texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shiftledger.llm.storage import save

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ["toxicity", "kept", "n_removed", "blocks", "repeats", "cut", "__id", "place"]
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je") for b in ("l", "mm", "no", "pra", "qui", "rst")]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(17)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    clean = [prose(80) for _ in range(140)]
    rows = clean + [clean[0] + " edit", clean[0]] + [prose(40) + " grumbolt " * 4 for _ in range(20)]
    shared = prose(60)
    rows += [f"{prose(50)} {shared} {prose(50)}" for _ in range(4)] + [None, "", "�" + prose(150_000)]
    docs = [(i, text, "aa", "web" if i % 5 else None, len(text or "")) for i, text in enumerate(rows)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(142 <= i < 162)) for i in range(165)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part_and_keeps_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"doc_id * 10 + {i} AS `{c}`" for i, c in enumerate(CLASHING)))
    before = {r.doc_id: r for r in docs.collect()}
    left = []
    for name in ("toxicity", "near_copies", "repeated_passages", "mixture"):
        docs = save(STAGES[name](spark, docs, folder), name)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns + CLASHING
        rows = docs.collect()
        assert all(r[c] == before[r.doc_id][c] for r in rows for c in CLASHING)
        left.append(Counter(r.doc_id for r in rows))
    toxic = set(range(142, 162))
    assert not toxic & set(left[0]) and len(left[0]) == len(before) - len(toxic)
    assert len(left[0]) - len(left[1]) == 2 and len({0, 140, 141} & set(left[1])) == 1
    assert set(left[1]) == set(left[2]) == set(left[3])
    texts = {r.doc_id: r.text for r in rows}
    assert all(len(texts[i]) < len(before[i].text) for i in range(162, 166)) and texts[5] == before[5].text and texts[168] == before[168].text
    tokens = STAGES["tokens"](spark, docs, folder).collect()
    assert len(tokens) == len(rows) and all(r.round_trip for r in tokens)


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, folder), name)
    assert docs.count() == 0
