"""Aligned tokens against a plain computation with the tokenizers' own libraries; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from shiftledger.llm import token_alignment


def encoders():
    """Ids and bytes of the tokens of a text, by either tokenizer."""
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES_FILE))
    shown = sorted(pre_tokenizers.ByteLevel.alphabet())
    plain = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or 174 <= x <= 255]
    value = {chr(x): x for x in plain} | dict(zip([c for c in shown if ord(c) > 255], [x for x in range(256) if x not in plain], strict=True))

    def encode_a(text):
        found = a.encode(" " + text, add_special_tokens=False)
        return found.ids, [bytes(value[c] for c in token) for token in found.tokens]

    def encode_b(text):
        ids = b.encode(text)
        names = [b.id_to_piece(i) for i in ids]
        return ids, [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names, strict=True)]

    return encode_a, encode_b


def expected(texts):
    encode_a, encode_b = encoders()
    groups, links = {}, {}
    for i, text in texts:
        groups[i], links[i] = [], Counter()
        (a, spelt_a), (b, spelt_b) = encode_a(text or ""), encode_b(text or "")
        if not text or b"".join(spelt_a) != b"".join(spelt_b) or b"".join(spelt_a) != b" " + text.encode():
            continue
        at_a = at_b = end_a = end_b = first_a = first_b = 0
        while at_a < len(a) or at_b < len(b):
            if end_a <= end_b and at_a < len(a):
                end_a, at_a = end_a + len(spelt_a[at_a]), at_a + 1
            else:
                end_b, at_b = end_b + len(spelt_b[at_b]), at_b + 1
            if end_a == end_b:
                groups[i].append((a[first_a:at_a], b[first_b:at_b]))
                links[i].update((x, y) for x in a[first_a:at_a] for y in b[first_b:at_b])
                first_a, first_b = at_a, at_b
    counts = Counter(pair for found in links.values() for pair in found)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(highest.get(x, 0), n)
    rows = {}
    for i, found in groups.items():
        told = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        rows[i] = (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[i].values()),
            sum(n for pair, n in links[i].items() if counts[pair] == highest[pair[0]]), sum(n * counts[pair] for pair, n in links[i].items()),
            hashlib.sha256(told.encode()).hexdigest() if found else "",
        )
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "hour", "Überstunden", "naïve", "12345", "e.g.", "shift-ledger", "値段", "\n", "  ", "don't", "<|endoftext|>", "<s>", "x" * 30]
    rows = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    rows += [None, "", " ", "\n", "▁", "a▁b", "<0x41>", "\x00", "😀👍🏽", "漢字" * 400, "zq" * 3000, rows[0], rows[0], "word " * 250_000]
    return list(enumerate(rows))


@pytest.mark.parametrize("part_pairs", [token_alignment.PART_PAIRS, 150])
def test_counts_over_all_documents(spark, texts, part_pairs, scratch):
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, links string").repartition(3)
    found = token_alignment.with_link_counts(token_alignment.align(docs), part_pairs).collect()
    want = expected(texts)
    assert len(found) == len(texts) and {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in found} == {
        i: row[:6] for i, row in want.items()
    }


def test_report_of_stored_tables(spark, texts, scratch):
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = token_alignment.document_alignments(spark, scratch).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(texts)


def test_bytes_of_neighbouring_tokens_are_joined_without_a_copy():
    spelt = pa.array([b"ab", b"c", b"d"], pa.large_binary())
    tokens = token_alignment._token_lists([[0, 1], [], [2, 2, 0]])
    joined = token_alignment._joined(tokens, spelt)
    assert joined.to_pylist() == [b"abc", b"", b"ddab"]
    assert joined.buffers()[2].size == len(b"abcddab")
    assert token_alignment._joined(token_alignment._token_lists([[], []]), spelt).to_pylist() == [b"", b""]


def test_no_documents(spark, texts):
    docs = spark.createDataFrame(texts[:1], "doc_id long, text string").limit(0)
    assert token_alignment.with_link_counts(token_alignment.align(docs)).count() == 0


def test_very_long_white_space_is_encoded(spark):
    docs = spark.createDataFrame([(" " * 1_500_000 + "x",)], "text string")
    (row,) = token_alignment.align(docs).collect()
    assert row.n_a >= row.n_groups > 0
