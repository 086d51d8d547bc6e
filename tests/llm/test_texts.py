"""Text operators against brute force, exact round trips and held-out rows; all texts are made up."""

import math
import os
import random
import resource
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shiftledger.llm import byte_bpe, kneser_ney, languages, mixture, repeated_passages, similar_texts, toxicity
from shiftledger.llm.texts import blocks, word_hashes

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je") for b in ("l", "mm", "no", "pra", "qui", "rst")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(7)
    base = prose(rng, 300)
    words = base.split()
    rows = [base, base, None, "", "   \n", "one two", "one two", "Ünï çødé", "aaaa" * 100, "x" * 250 + " " + "x" * 250]
    for _ in range(25):  # near copies of different similarity
        changed = list(words)
        for _ in range(rng.randrange(1, 14)):
            changed[rng.randrange(len(changed))] = "edit"
        rows.append(" ".join(changed))
    rows += [prose(rng, 40) + " " + base[:400] + " " + prose(rng, 40) for _ in range(6)]
    rows += [prose(rng, n) for n in (1, 4, 5, 6, 64, 80, 500, 3000)]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3).cache()


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_similar_groups_match_brute_force(corpus):
    sets = {}
    for i, text in corpus.collect():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = similar_texts.similar_groups(corpus).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def assert_exactly_the_repeated_bytes_go(docs):
    texts = {i: (t or "").encode() for i, t in docs.collect()}
    starts = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.cut_repeats(docs).collect()}
    for i, text in texts.items():
        gone = {p for k in range(len(text) - 199) if starts[text[k : k + 200]] > 1 for p in range(k, k + 200)}
        assert got[i] == bytes(b for p, b in enumerate(text) if p not in gone), i


def test_exactly_the_repeated_bytes_go(corpus):
    assert_exactly_the_repeated_bytes_go(corpus)


def test_text_around_a_frequent_short_line_stays(spark):
    rng = random.Random(11)
    line = prose(rng, 60)[:180]
    rows = [f"{rng.getrandbits(240):060x}{line}{rng.getrandbits(240):060x}" for _ in range(3000)]
    rows += [f"{rng.getrandbits(240):060x}{line} and thirty more bytes that two share{i}" for i in range(2)]
    assert_exactly_the_repeated_bytes_go(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_tokens_equal_the_library_and_decode_to_the_text(spark, corpus):
    tiktoken = pytest.importorskip("tiktoken")
    from tiktoken.load import load_tiktoken_bpe

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    ranks = byte_bpe.read_ranks(spark, path)
    for row in byte_bpe.decode(byte_bpe.encode(corpus, ranks), ranks).collect():
        assert row.input_ids == library.encode_ordinary(row.text or "") and row.decoded == (row.text or "")


def test_mix_repeats_small_sources_and_leaves_nothing_out(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 10 < 8 else "small", "w " * (i % 7)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    drawn = mixture.mix(docs, ["doc_id"]).collect()
    assert {r.doc_id for r in drawn} == set(range(1000))
    taken = Counter(r.source for r in drawn)
    assert taken["big"] == 700 and 1.9 < taken[None] / 100 <= 2.1 and 1.2 < taken["small"] / 200 <= 2.1
    assert mixture.mix(docs.limit(0), ["doc_id"]).count() == 0


def test_toxicity_is_learnt_and_holds_on_other_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) + (" grumbolt " if i % 4 == 0 else " ") + prose(rng, 20), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 400"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 400"), model).collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in found)
    empty = toxicity.train(docs, docs.where("false").select("doc_id", "toxic"))
    assert toxicity.score(docs.limit(3), empty).count() == 3


def test_language_is_told_on_unseen_texts(spark):
    rng = random.Random(5)
    sounds = {"aa": "aeblt", "bb": "oukrs", "cc": "iymnd"}
    rows = [(i, lang, "".join(rng.choice(sounds[lang] + " ") for _ in range(200))) for i in range(90) for lang in sounds]
    docs = spark.createDataFrame([*rows, (900, "aa", "123 !"), (901, None, None)], "doc_id long, lang string, text string")
    model = languages.train(docs.where("doc_id < 60"))
    found = languages.identify(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)


def test_trigram_model_prefers_what_it_saw(spark, corpus):
    model = kneser_ney.train(corpus.where("doc_id % 2 = 0"))
    found = kneser_ney.score(corpus, model).collect()
    assert all(r.n_tokens == len((r.text or "").split()) + 1 for r in found)
    assert sum(r.log10_probability for r in found) > sum(r.log10_unigram for r in found)
    assert all(r.log10_probability < 0 for r in found)


def test_scores_are_those_of_all_orders_up_to_trigrams(spark, corpus):
    def grams(text):
        words = ["<", "<", *(text or "").lower().split(), ">"]
        return list(zip(words, words[1:], words[2:]))

    train = corpus.where("doc_id % 2 = 0")
    model = kneser_ney.train(train)
    counts = {3: Counter(g for r in train.collect() for g in grams(r.text))}
    for n in (2, 1):
        counts[n] = Counter()
        for gram, count in counts[n + 1].items():
            counts[n][gram[1:]] += count if gram[1] == "<" else 1
    contexts = {n: {} for n in counts}
    for n in counts:
        for gram, count in counts[n].items():
            contexts[n].setdefault(gram[:-1], []).append(count)

    def chance(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        n, less = len(gram), (0, *model.discounts[len(gram) - 1])
        after = contexts[n].get(gram[:-1])
        if not after:
            return chance(gram[1:])
        count = counts[n][gram]
        return (count - less[min(count, 3)] + sum(less[min(c, 3)] for c in after) * chance(gram[1:])) / sum(after)

    for r in kneser_ney.score(corpus, model).collect():
        assert r.log10_probability == pytest.approx(sum(math.log10(chance(g)) for g in grams(r.text))), r.doc_id


def test_counting_in_parts_changes_no_score(spark, corpus, monkeypatch):
    def scores(model):
        return {r.doc_id: (r.n_known, r.log10_unigram, r.log10_probability) for r in kneser_ney.score(corpus, model).collect()}

    train = corpus.where("doc_id % 2 = 0")
    whole = kneser_ney.train(train)
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 1000)
    parts = kneser_ney.train(train)
    assert (whole.part_bits, parts.part_bits) == (0, 2)
    assert (parts.tokens, parts.vocabulary, parts.discounts, parts.places) == (whole.tokens, whole.vocabulary, whole.discounts, whole.places)
    expected = scores(whole)
    assert all(found == pytest.approx(expected[i]) for i, found in scores(parts).items())


def test_a_shard_of_trigrams_has_the_whole_counts_of_their_pairs():
    words = kneser_ney.mix(np.arange(1, 13, dtype=np.uint64)).reshape(4, 3)
    grams = np.concatenate([words, words[[1, 2, 3, 0], :1]], axis=1)[:, [3, 1, 2]]  # the same pairs after other words
    both = np.concatenate([words, grams])
    keys, pairs = kneser_ney._trigram_keys(both, 5, 2), kneser_ney._keys(both[:, 1:], 2)
    assert len(set(keys.tolist())) == 8 and len(set(pairs.tolist())) == 4
    assert (keys >> np.uint64(59) == pairs >> np.uint64(59)).all()


def test_stored_counts_take_little_more_room_than_their_keys(scratch):
    counts = np.ones((100_000, 4), dtype=np.int64)
    counts[7] = 10**12
    kneser_ney._store(scratch, "6-0", np.arange(100_000, dtype=np.uint64), counts)
    assert os.path.getsize(f"{scratch}/6-0") < 100_000 * 9.1
    _, stored = kneser_ney.stored_counts(scratch, "6-0")
    assert (stored[np.arange(100_000)] == counts).all()


def test_a_word_is_judged_by_the_two_before_it(spark):
    docs = spark.createDataFrame([("a x p",), ("b x q",)] * 5 + [("a x q",)], "text string")
    found = {r.text: r.log10_probability for r in kneser_ney.score(docs, kneser_ney.train(docs.where("text <> 'a x q'"))).collect()}
    assert found["a x p"] > found["a x q"] + 0.3


def test_words_with_half_a_hash_in_common_share_no_counts(spark):
    hashes, _ = word_hashes(next(blocks(pa.array([" ".join(f"w{i}" for i in range(400_000))]))))
    order = np.argsort(hashes)
    at = np.flatnonzero(np.diff(hashes[order] >> np.uint64(32)) == 0)[0]
    seen, unseen = f"a w{order[at]}", f"a w{order[at + 1]}"
    model = kneser_ney.train(spark.createDataFrame([(seen,), ("b c",)] * 5, "text string"))
    found = {r.text: r.log10_probability for r in kneser_ney.score(spark.createDataFrame([(seen,), (unseen,)], "text string"), model).collect()}
    assert found[seen] > found[unseen] + 0.3


def test_what_follows_a_frequent_word_is_dealt_to_all_shards(spark):
    model = kneser_ney.train(spark.createDataFrame([(f"the w{i}",) for i in range(2000)], "text string"))
    sizes = {}
    for name in os.listdir(model.folder):
        sizes.setdefault(name.split("-")[0], []).append(len(kneser_ney.stored_counts(model.folder, name)[0]))
    assert all(max(n) < 0.6 * sum(n) for n in sizes.values() if sum(n) > 1000)


def test_more_shards_than_a_process_may_open(scratch):
    for n in range(400):
        kneser_ney._store(scratch, f"1-{n}", np.arange(n + 1, dtype=np.uint64), np.arange(n + 1) * 2)
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    kneser_ney.stored_counts.cache_clear()
    resource.setrlimit(resource.RLIMIT_NOFILE, (len(os.listdir("/proc/self/fd")) + 250, limits[1]))
    try:
        found = [kneser_ney.stored_counts(scratch, f"1-{n}") for n in range(400)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert all(keys[-1] == n and counts[-1, 0] == 2 * n for n, (keys, counts) in enumerate(found))


def test_texts_that_share_a_doc_id_are_all_kept(spark):
    rng = random.Random(13)
    a, b, c, d = (prose(rng, 300) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a + " edit"), (3, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.text.removesuffix(" edit") for r in kept) == sorted([a, b, c, d, d])
