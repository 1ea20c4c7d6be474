"""Tokens, fingerprints, passages and scores against plain versions on every text."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from riskloom.llm import decontaminate, direct_codes, language_model, simhash, token_counts, token_store
from riskloom.llm.components import smallest_reachable

PIECES = ["a", "B", " ", "  ", "\n", "\t", "▁", "é", "The", "<|endoftext|>", "<s>", "日", "　", "'", "'s", "1",
          ",", ".", "\0", "é", "\r\n", "\x0b", "|"]


@pytest.fixture(scope="module")
def random_texts():
    draw = random.Random(5)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 12))) for _ in range(3000)]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_token_counts_equal_the_tokenizer(spark, documents, odd_texts, random_texts, tokenizers):
    import sentencepiece

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = odd_texts + random_texts
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(texts), file).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
    assert rows[8].n_bytes == len(odd_texts[8].encode()) and rows[0].n_bytes == 0
    assert rows[6].over_limit and not rows[3].over_limit
    assert token_counts.count_tokens(documents([]), file).collect() == []


def test_store_returns_the_tokenizer_ids_at_their_positions(spark, documents, odd_texts, random_texts, tokenizers,
                                                            tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    texts = odd_texts + random_texts
    expected = [e.ids + [1] for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    store = str(tmp_path / "store")
    token_store.write_tokens(documents(texts), store, file)
    at = 0
    for row, ids in zip(sorted(token_store.read_documents(spark, store).collect()), expected, strict=True):
        assert row.start == at and np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    flat = [i for ids in expected for i in ids]
    for position in (0, len(flat) // 2, len(flat) - 1):
        assert token_store.token_at(spark, store, position) == flat[position]
    with pytest.raises(IndexError):
        token_store.token_at(spark, store, len(flat))
    described = token_store.tokenize_documents(spark, documents(texts[:5])).orderBy("doc_id").collect()
    assert described[3].ids_crc32 == zlib.crc32(np.array(expected[3], "<u4").tobytes())
    assert token_store.tokenize_documents(spark, documents([])).collect() == []


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_direct_codes_give_every_integer(size):
    values = (np.random.default_rng(size).pareto(0.3, size) * 100 % 2**32).astype(np.uint32)
    codes = direct_codes.DirectCodes(direct_codes.encode(values))
    assert codes.decode().tolist() == values.tolist() == [codes[i] for i in range(size)]


def plain_fingerprint(text, width=3):
    found = words(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + width]), 42)
              for i in range(max(1, len(found) - width + 1))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count(odd_texts, random_texts):
    texts = odd_texts + random_texts
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == [plain_fingerprint(t) for t in texts]


def plain_groups(prints, keys, bits=2):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                group[root(i)] = root(j)
    return [min(keys[j] for j in range(len(prints)) if root(j) == root(i)) for i in range(len(prints))]


def test_links_join_what_pairwise_comparison_joins(spark):
    draw = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):  # chains and clouds around common centres, so that links share lists
        centre = draw.getrandbits(64)
        for _ in range(30):
            prints.add(centre)
            centre ^= 1 << draw.randrange(64) | 1 << draw.randrange(10)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    found = simhash.link_fingerprints(frame).collect()
    values = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)],
                                   "print long, value long")
    groups = {r[0] % 2**64: r[1] for r in smallest_reachable(spark.createDataFrame(
        found, "src long, dst long"), values, "print", "value").collect()}
    assert [groups[p] for p in prints] == plain_groups(prints, list(range(len(prints))))


def test_long_posting_lists_link_like_short_ones(monkeypatch):
    draw = random.Random(4)
    values = np.array(sorted({draw.getrandbits(16) for _ in range(500)}), np.uint64)
    mask = (1 << 64) - (1 << 16)
    by_reach = set(zip(*(x.tolist() for x in simhash._links(values, mask, 2))))
    monkeypatch.setattr(simhash, "SHORT_LIST", 10_000)
    assert by_reach == set(zip(*(x.tolist() for x in simhash._links(values, mask, 2))))


def test_near_duplicates_of_odd_rows(documents, odd_texts):
    rows = simhash.near_duplicates(documents(odd_texts + ["one two three four."])).orderBy("doc_id").collect()
    assert [r.component_id for r in rows[:6]] == [0, 0, 0, 3, 3, 3] and rows[-1].component_id == 3
    assert rows[0].fingerprint == "0" * 16 and [r.stays for r in rows[3:6]] == [True, False, False]
    keyless = simhash.near_duplicates(documents([(None, "a b c d"), (5, "a b c d"), (None, "e f g h")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in keyless) == [(0, 0), (0, 5), (5, 5)]
    assert simhash.near_duplicates(documents([])).collect() == []


def test_passages_equal_a_plain_search(spark, documents, odd_texts):
    draw = random.Random(9)
    vocabulary = ["the", "of", "Tide", "moor", "x1", "é"]
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(n))) for i, n in enumerate([0, 1, 4, 10, 11, 25, 25])]
    items[1] = (1, "moor-")
    items += [(6, items[6][1]), (7, None), (None, "of of of the")]
    texts = odd_texts + [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))) for _ in range(100)]
    texts += [f"{texts[20]}, {items[5][1].upper()}! {texts[21]}", items[4][1], f"{items[3][1]} {items[3][1]}"]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def plain(text):
        found, hit, names = pattern.findall(lower(text)), set(), set()
        for name, item in items:
            own = pattern.findall(lower(item))
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k:k + 10]
                for at in range(len(found) - len(window) + 1):
                    if found[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add("" if name is None else str(name))
        return len(found), len(hit), sorted(names)

    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontaminate.BLOCK_PATTERNS, 30):
        rows = decontaminate.find_passages(documents(texts), table, block_patterns=block).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [plain(t) for t in texts]
    assert rows[0].score == "own"
    assert decontaminate.find_passages(documents([]), table).collect() == []


def test_language_model_sums_and_learns(documents, odd_texts):
    draw = random.Random(1)
    phrases = ["cold rain on the hill", "the old mill by the river", "a red boat at sea"]
    texts = odd_texts + [" ".join(draw.choice(phrases) for _ in range(20)) for _ in range(150)]
    rows = language_model.score_documents(documents(texts)).orderBy("doc_id").collect()
    training = [w for r, t in zip(rows, texts) if not r.held_out for w in [*words(t), None]]
    counts = {w: training.count(w) for w in set(training)}
    floor = len(training) + 0.1 * (len(counts) + 1)
    for row, text in zip(rows, texts):
        own = [*words(text), None]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        assert (row.n_tokens, row.train_tokens) == (len(own), len(training))
        assert row.n_known == sum(w in counts for w in own)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.1) / floor) for w in own))
    unseen = [r for r in rows[12:] if r.held_out]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert language_model.score_documents(documents([])).collect() == []


def test_probabilities_after_a_state_add_up_to_one():
    """Over all known words and the unknown one, behind a word with successors seen in training."""
    counts, successors = np.array([6, 3, 1, 0]), np.array([2, 1, 1, 0])
    seen = {(0, 1): 3, (0, 2): 3}  # word 0 before words 1 and 2
    total = 0
    for word in range(4):
        block = language_model.Block(np.array([0, word], np.int32), np.array([0, 2]), np.array([False]),
                                     np.array([10, 20, 30, 40], np.uint64))
        pair_counts = np.array([seen.get((int(c), word), 0) if c == 0 else 0 for c in block.context])
        _, along = language_model._walk(block, counts, successors, pair_counts, 10, 3)
        total += 10 ** along[1]
    assert total == pytest.approx(1)


def test_every_seen_pair_counts_however_rare_its_words(documents):
    """Scores equal those of a plain model of all pairs, in a corpus where most words are rare."""
    draw = random.Random(2)
    texts = ["filler " * 60_000] + [" ".join(f"w{int(draw.paretovariate(0.5)) % 900}" for _ in range(30))
                                    for _ in range(200)]
    rows = language_model.score_documents(documents(texts).repartition(5)).orderBy("doc_id").collect()
    lines = [[None, *words(t), None] for t in texts]
    pairs = Counter(p for r, own in zip(rows, lines) if not r.held_out for p in zip(own, own[1:]))
    before, after = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        after[b] += n
    successors = Counter(a for a, _ in pairs)
    tokens = sum(after.values())

    def probability(a, b):
        alone = (after[b] + 0.1) / (tokens + 0.1 * (len(after) + 1))
        return (max(pairs[a, b] - 0.75, 0) + 0.75 * successors[a] * alone) / before[a] if before[a] else alone

    assert {r.held_out for r in rows} == {True, False}
    for row, own in zip(rows, lines):
        assert row.score == pytest.approx(sum(np.log10(probability(a, b)) for a, b in zip(own, own[1:])))
