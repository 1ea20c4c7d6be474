"""Ranked search against scores computed from the formula over plain lists."""

import math
import random
import re
from collections import Counter

import pytest

from riskloom.llm import ranked_search


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(documents, items, top):
    counted = [(key, Counter(terms(text))) for key, text in documents]
    counted = [(key, c) for key, c in counted if c]
    n_documents, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(terms(text))
    for item, wanted in texts.items():
        scores = []
        for key, c in counted:
            m = 50 + 50 * sum(c.values()) * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, key is not None, key))
        for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, key, -score


@pytest.mark.parametrize("top,group_items", [(5, 3), (50, 400)])
def test_equals_scores_of_all_pairs(spark, documents, odd_texts, top, group_items):
    draw = random.Random(11)
    words = ["the", "The", "of", "tide", "moor", "Ünder", "ünder", "x1", "lamp", "日本"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 90))) + "." for _ in range(400)]
    texts += odd_texts + [texts[0]] * 9 + [(None, "tide lamp"), (7, "tide tide")]
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(9)] + [
        (9, None), (10, "?!"), (11, "nowhere"), (1, "lamp x1"), (1, "lamp x1"), (None, "word tide")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(documents(rows).repartition(3), table, top=top, group_items=group_items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(rows, items, top)))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(documents([]), items).collect() == []
    assert ranked_search.rank_documents(documents([None, ""]), items).collect() == []
    assert ranked_search.rank_documents(documents(["a b"]), items.limit(0)).collect() == []
