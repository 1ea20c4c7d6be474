"""Language models against the formula over plain counts, and recognition on made-up languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from riskloom.llm import language_id as lid

WORDS = {"tide": 5, "tidy": 1, "te": 2, "édit": 3, "x": 1}


def probability(run, letter):
    """Interpolated Kneser-Ney over padded words: ``letter`` after ``run``."""
    padded = [(" " * (lid.ORDER - 1) + w + " ", n) for w, n in WORDS.items()]

    def count(length):
        grams = Counter()
        for word, n in padded:
            for end in range(lid.ORDER, len(word) + 1):
                grams[word[end - lid.ORDER:end]] += n
        for shorter in range(lid.ORDER - 1, length - 1, -1):
            grams = Counter(g[1:] for g in grams)
        return grams

    share = lid.UNSEEN
    for length in range(1, lid.ORDER + 1):
        context = run[len(run) - length + 1:]
        after = {g[-1]: n for g, n in count(length).items() if g[:-1] == context}
        if after:
            left = sum(min(lid.DISCOUNT, n) for n in after.values())
            own = after.get(letter, 0)
            share = (own - min(lid.DISCOUNT, own) + left * share) / sum(after.values())
    return share


def test_bits_equal_the_formula():
    fitted = lid.fit_language(pa.array(list(WORDS)), np.array(list(WORDS.values())))
    tables = list(zip(*[[np.frombuffer(x, kind) for x in fitted[name]] for name, kind in
                        (("runs", np.uint64), ("shares", np.float32), ("passed", np.float32))]))
    tried = ["tide", "tied", "édité", "zz", "t"]
    (bits,) = lid._bits(lid.Letters(pa.array(tried)), [lid.Language("a", tables)])
    for word, found in zip(tried, bits):
        padded = " " * (lid.ORDER - 1) + word + " "
        exact = -sum(math.log2(probability(padded[i - lid.ORDER + 1:i], padded[i])) for i in range(lid.ORDER - 1, len(padded)))
        assert math.isclose(found, exact, rel_tol=1e-5)


def texts_of(syllables, n, draw):
    return [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.randint(4, 40))) for _ in range(n)]


def test_recognises_held_out_texts(spark, odd_texts):
    draw = random.Random(2)
    # Made-up languages of a few syllables each.
    made = {"aa": ["ka", "to", "mi"], "bb": ["sch", "en", "ge"], None: ["ка", "то"]}
    rows = [(t, lang) for lang, syllables in made.items() for t in texts_of(syllables, 300, draw)]
    rows += [(t, None) for t in odd_texts] + [("1234 - ?!", "bb"), (rows[0][0], "aa"), (rows[0][0], "aa")]
    table = spark.createDataFrame([(i, t, lang, "own", "own") for i, (t, lang) in enumerate(rows)] + [(None, "kato", None, "", "")],
                                  "doc_id long, text string, lang string, score string, lang_pred string")
    found = {r.doc_id: r for r in lid.recognise_languages(table).collect()}
    assert len(found) == len(rows) + 1 and found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].lang_pred == lang for i, (_, lang) in enumerate(rows[:600]))
    assert min(found[i].score for i in range(600)) > 0.9
    assert np.mean([found[i].rejected for i in range(600)]) < 0.02 and all(found[i].rejected for i in range(600, 900))
    for i, (text, _) in enumerate(rows):
        lettered = any(c.isalpha() for c in text or "")
        assert found[i].lang_pred in ("aa", "bb") if lettered else tuple(found[i])[2:4] == ("und", 0.0)
    assert 0.1 < np.mean([r.held_out for r in found.values()]) < 0.3


def test_nothing_to_learn_from(spark, documents):
    unlabelled = documents(["some text", None]).selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert {tuple(r)[2:4] for r in lid.recognise_languages(unlabelled).collect()} == {("und", 0.0)}
    assert lid.recognise_languages(unlabelled.limit(0)).collect() == []
    one = documents(["some text here"] * 20 + ["more of the text"] * 20)
    assert {r.lang_pred for r in lid.recognise_languages(one).collect()} <= {"en", "und"}
