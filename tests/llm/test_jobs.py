"""The whole jobs on small tables with odd rows, and on empty tables; all rows are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from shiftledger.llm import (
    benchmark_overlap, byte_bpe, conversations, kneser_ney, languages, lexical_search, mixture, repeated_passages,
    similar_texts, similar_vectors, token_alignment, toxicity, vector_search,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, kept long, score double, n_tokens string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
JOBS = {
    "mixture": mixture.document_mixture,
    "perplexity": kneser_ney.document_perplexity,
    "similar texts": similar_texts.document_groups,
    "toxicity": toxicity.document_toxicity,
    "tokens": byte_bpe.document_tokens,
    "nearest": vector_search.nearest_embeddings,
    "chats": conversations.chat_texts,
    "repeats": repeated_passages.document_repeats,
    "similar vectors": similar_vectors.embedding_groups,
    "languages": languages.document_languages,
    "benchmark": benchmark_overlap.contaminated_documents,
    "alignment": token_alignment.document_alignments,
    "search": lexical_search.rank_documents,
}
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je") for b in ("l", "mm", "no", "pra", "qui", "rst")]


def write(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(23)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    shared = prose(60)
    texts = [prose(rng.randrange(1, 90)) for _ in range(60)] + [f"{prose(9)}\n{shared} {prose(9)}" for _ in range(3)]
    texts += [None, "", " \n", "Ünï çødé", prose(230_000)]
    docs = [(i, t, rng.choice(["aa", "bb", None]), rng.choice(["web", "books", None]), None, 1, 0.5, "x") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)], i % 2) for i in range(120)]
    write(
        spark, folder, documents=docs, labels=[(i, 1, i % 3 // 2) for i in range(len(docs))],
        benchmark=[(1, " ".join(shared.split()[5:25])), (2, "nowhere to be found"), (3, None)],
        embeddings=[*vectors, (200, vectors[3][1], 1), (201, None, 1), (202, [float("nan")] * 8, 1)],
        conversations=[(c, t, "user", f"turn {t}") for c in (1, 2) for t in range(c)],
    )
    return folder, texts


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def held_out(i, parts, rest):
    return zlib.crc32(str(i).encode()) % parts == rest


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(spark, tmp_path, name):
    write(spark, tmp_path)
    assert JOBS[name](spark, str(tmp_path)).collect() == []


def test_base_scores_are_those_of_single_words(spark, tables):
    folder, texts = tables
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if not held_out(i, 7, 2) for w in ws)
    total = sum(seen.values())
    rows = kneser_ney.document_perplexity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(r.doc_id, 7, 2), len(words), total)
        assert r.n_known == sum(w in seen for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))


def test_digests_of_tokens(spark, tables):
    folder, texts = tables
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    for r in byte_bpe.document_tokens(spark, folder).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert r[1:] == (len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id] or ""))


def test_digests_of_what_repeats_leave(spark, tables):
    folder, texts = tables
    data = [(t or "").encode() for t in texts]
    starts = Counter(hash(d[i : i + 200]) for d in data for i in range(len(d) - 199))
    for r in repeated_passages.document_repeats(spark, folder).collect():
        d = data[r.doc_id]
        covered = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - 199):
            if starts[hash(d[i : i + 200])] > 1:
                covered[i : i + 200] = True
        left = np.frombuffer(d, np.uint8)[~covered[:-1]].tobytes()
        spans = int((covered[:-1] & ~covered[1:]).sum())
        assert r[1:] == (len(d), int(covered.sum()), spans, sha(left)), r.doc_id


def test_classifiers_score_every_row(spark, tables):
    folder, texts = tables
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == held_out(r.doc_id, 4, 2) for r in rows)
    rows = languages.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(0 <= r.score <= 1 and r.held_out == held_out(r.doc_id, 5, 0) for r in rows)
    assert all(isinstance(r.lang_ambiguous, bool) for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {i for i, t in enumerate(texts) if not (t or "").strip()}


def test_nearest_embeddings(spark, tables):
    folder, _ = tables
    whole = {r.vec_id: np.floor(np.array(r.embedding, dtype=float) * 256) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 201").collect()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in vector_search.nearest_embeddings(spark, folder).collect()) == sorted(want)


def test_other_jobs_keep_every_row(spark, tables):
    folder, texts = tables
    for name in ("similar texts", "benchmark", "alignment"):
        assert sorted(r.doc_id for r in JOBS[name](spark, folder).collect()) == list(range(len(texts))), name
    hit = {r.doc_id: (r.n_hit, r.n_items) for r in JOBS["benchmark"](spark, folder).where("contaminated").collect()}
    assert hit == {i: (20, 1) for i in (60, 61, 62)}
    groups = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in JOBS["similar vectors"](spark, folder).collect()}
    assert groups[3] == (1, 3, True) and groups[200] == (1, 3, False) and groups[201] == (0, 201, True) and len(groups) == 123
    assert [r.conv_id for r in JOBS["chats"](spark, folder).collect()] == [2]
    assert {r.item_id for r in JOBS["search"](spark, folder).collect()} >= {1}
