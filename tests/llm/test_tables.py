"""Copies, mixing, quality, personal data, licences and the pipeline on small tables."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import exact_dedup, licences, mixing, personal_data, quality, weak_labels
from riskloom.llm.licence_texts import LICENCES


def test_copies_equal_grouping_by_text(documents, odd_texts):
    rows = exact_dedup.mark_exact_copies(documents(odd_texts + [(None, "one two three four.")])).collect()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in odd_texts]
    for row in rows:
        if row.doc_id is not None:
            same = [i for i, t in enumerate(texts) if t == texts[row.doc_id]]
            assert row.keep_id == same[0] and row.kept == (row.doc_id == same[0])
            assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
            assert row.group_size == len(same) + (texts[row.doc_id] == "one two three four.")
        else:
            assert row.keep_id == 4 and not row.kept
    assert exact_dedup.mark_exact_copies(documents([])).collect() == []


def test_budgets_move_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("b", "y", 1000.0)],
                                   "domain string, lang string, limit double")
    weights = spark.createDataFrame([("b", None, 3.0), ("b", "y", 2.0)], "domain string, lang string, weight double")
    found = {(r.domain, r.lang): r.budget for r in
             mixing.share_budgets(leaves, ["domain", "lang"], 400, weights).collect()}
    assert found == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100, ("b", "y"): 200}
    # A family that is short as a whole leaves the rest to its parent's siblings.
    found = {(r.domain, r.lang): r.budget for r in
             mixing.share_budgets(leaves.where("lang = 'x'"), ["domain", "lang"], 400).collect()}
    assert found == {("a", "x"): 10, ("b", "x"): 390}


def test_leaves_take_whole_epochs_and_a_prefix(spark):
    draw = random.Random(3)
    sizes = {"big": 900, "small": 30}
    rows = [(i, "d", "en", s, draw.randint(0, 9)) for s, n in sizes.items() for i in range(n)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")
    out = mixing.mix(docs, total_share=0.5, max_epochs=3).collect()
    total = {s: sum(r[4] for r in rows if r[3] == s) for s in sizes}
    taken = Counter()
    for r in out:
        taken[r.source] += r.n_tokens
    assert taken["small"] == 3 * total["small"]
    wanted = 0.5 * sum(total.values()) - taken["small"]
    assert wanted - 1 <= taken["big"] < wanted + 10
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs, total_share=0.5, max_epochs=3).collect()))
    assert mixing.mix(docs.limit(0)).collect() == []


def test_word_count(documents, odd_texts):
    counted = documents(odd_texts).select(mixing.word_count(F.col("text")).alias("n"), "text").collect()
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in counted)


def test_quality_is_learnt_from_labels(spark, documents, odd_texts):
    draw = random.Random(8)
    good = [" ".join(draw.choice(["tide", "moor", "the", "and", "lamp,"]) for _ in range(50)) for _ in range(300)]
    bad = [re.sub(" ", "$$$ ", t).upper() for t in good[:150]]
    texts = good + bad + odd_texts
    labels = [(i, int(i < 300)) for i in range(450)] + [(3, 1), (4, None), (None, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality.score_quality(documents(texts), labels, keep=["doc_id"]).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 450]
    assert len(held) > 100 and np.mean([r.predicted == (r.doc_id < 300) for r in held]) > 0.97
    unlabelled = quality.score_quality(documents(odd_texts), labels.limit(0), keep=["doc_id"]).collect()
    assert all(abs(r.score - 0.5) < 0.01 for r in unlabelled)
    assert quality.score_quality(documents([]), labels, keep=["doc_id"]).collect() == []


def test_isotonic_curve_pools_what_falls():
    x, y = quality.isotonic_curve(np.array([0.1, 0.2, 0.3]), np.array([5.0, 1.0, 9.0]), np.array([10.0, 10.0, 10.0]))
    assert x.tolist() == pytest.approx([0.15, 0.3]) and y.tolist() == pytest.approx([0.3, 0.9])


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
                    "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255}[kind]:
                spans.append((m.start(), order, m.end()))
    return sorted(spans)


def test_base_spans_equal_a_plain_search(documents, odd_texts):
    """The numbers and addresses are made up for the test."""
    draw = random.Random(6)
    parts = ["a@b.co", "x_", "%", "@", ".", "1.2.3.4", "255.", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "+",
             "+49 (30) 555-0101", " ", "-", "7", "é", "\U0001f600", "call ", "card ", "(030) 555-0199", "\n"]
    texts = odd_texts + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 15))) for _ in range(1500)]
    texts += ["9" * 30_000, "a." * 20_000, "1.2.3.4 " * 300]
    rows = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [sorted(map(lambda s: (s.begin, s.kind, s.end), r.base)) for r in rows] == [plain_spans(t) for t in texts]
    assert all(len(r.spans) >= len(r.base) for r in rows) and any(len(r.spans) > len(r.base) for r in rows)
    assert personal_data.find_personal_data(documents([])).collect() == []


def test_truth_is_found_from_unreliable_votes():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.4
    right = draw.random((4000, 4)) < [0.95, 0.8, 0.8, 0.55]
    votes = np.where(right == truth[:, None], 1, -1)
    cases = Counter(map(tuple, votes.tolist()))
    likely = weak_labels.estimate_truth(list(cases), list(cases.values()))
    weights = weak_labels.fit_logistic(list(cases), likely, list(cases.values()))
    guess = np.hstack([votes, np.ones((4000, 1))]) @ weights > 0
    assert (guess == truth).mean() > 0.93 and weights[0] > weights[3]


def test_licences_whatever_their_spelling(documents, odd_texts):
    mit, bsd = LICENCES["MIT"][0], LICENCES["BSD-3-Clause"][0]
    texts = ["Copyright (c) 2020 A. Writer\n\n" + mit.upper().replace(",", " ,"), bsd.replace("\n", "\r\n"), mit[:-20],
             "Some prose.\nReleased under the MIT Licence.\nLicensed under CC BY-NC 4.0", "LICENSED UNDER APACHE LICENCE, VERSION 2.0!"]
    rows = licences.find_licences(documents(texts + odd_texts)).orderBy("doc_id").collect()
    assert [r.license_id for r in rows[:5]] == ["MIT", "BSD-3-Clause", None, None, "Apache-2.0"]
    assert rows[3].notices == ["CC-BY-NC-4.0", "MIT"] and rows[2].notices == []
    assert len(rows) == len(texts + odd_texts) and rows[5].digest is None
    assert all(r.license_id is None and r.notices == [] for r in rows[5:])
    assert licences.find_licences(documents([])).collect() == []


def test_whole_licence_files_and_headers(documents):
    """Every shipped text is known however its paragraphs are wrapped, and a header within a source file."""
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    wrapped = ["\n\n".join(textwrap.fill(p, 50) for p in re.split(r"\n\s*\n", LICENCES[n][-1])) for n in names[:1] + names[5:]]
    apache = """# Copyright 2020 A. Writer
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0

import os"""
    gnu = """/* This program is free software: you can redistribute it and/or modify it
 * under the terms of the GNU Affero General Public License as published by the Free
 * Software Foundation, either version 3 of the License, or (at your option) any later version.
 */
int main;"""
    texts = [LICENCES[n][0] for n in names] + wrapped + [apache, gnu]
    rows = licences.find_licences(documents(texts)).orderBy("doc_id").collect()
    assert [r.license_id for r in rows] == [*names, "Apache-2.0", "MPL-2.0", "CC0-1.0", None, None]
    assert [r.notices for r in rows[-2:]] == [["Apache-2.0"], ["AGPL-3.0"]]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, odd_texts, small):
    folder = small
    draw = random.Random(12)
    texts = [" ".join("".join(draw.choice("aeioulrst") for _ in range(5)) for _ in range(80)) for _ in range(40)]
    passage = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    docs = documents(texts + [texts[0], f"{texts[1]} {passage}"] + odd_texts + [(3, texts[3])])
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert one.columns == docs.columns
    ids = [r.doc_id for r in one.collect()]
    assert set(range(40)) <= set(ids) and 40 not in ids and len(ids) == len(set(ids))
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert clean.schema == docs.schema and clean.count() == docs.count() - 1
    assert clean.where("doc_id = 41").isEmpty() and clean.where("items = 'own' and text_hash = 7").count() == clean.count()
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).isEmpty()


def test_pipeline_runs_over_the_tables(spark, small):
    out = corpus_pipeline.run(spark, small).orderBy("doc_id").collect()
    assert len(out) > 50 and out[0].start == 0
    assert all(b.start == a.start + a.n_tokens for a, b in zip(out, out[1:]))


def test_stages_keep_columns_whatever_their_names(spark, small, documents, tmp_path):
    docs = documents(["good text of some words", "good text of some words", None]).selectExpr(
        "*", "1 AS _hash", "2 AS _chosen_id", "3 AS row", "4 AS hash", "5 AS id", "6 AS chosen_id", "7 AS copy")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert all(tuple(r)[-7:] == (1, 2, 3, 4, 5, 6, 7) for r in kept.collect())
    # Without labels there is nothing to judge by, so everything stays.
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 3


def test_written_spans_and_counts(documents, odd_texts, tmp_path):
    # Contact details made up for the test.
    texts = ["mail a.b@c.org or x@y.de, tel +49 30 1234567, host 10.0.0.1 and 300.1.1.1", "4111 1111 1111 1111 4111 1111 1111 1112",
             "é a@b.c"] + odd_texts
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal_data.document_personal_data(documents(texts).sparkSession, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = sorted(plain_spans(texts[r.doc_id]))
        kinds = [kind for _, kind, _ in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in range(4)]
        written = ",".join(f"{personal_data.KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(r.spans.split(","))


def test_many_matches_in_one_text(documents):
    # One text with thousands of made-up addresses.
    text = "write to a.b@c.org or 10.2.3.4 " * 20_000
    (row,) = personal_data.find_personal_data(documents([text])).collect()
    assert len(row.base) == 40_000 and row.base[-1].end == len(text) - 1
