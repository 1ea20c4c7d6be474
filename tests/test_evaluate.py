"""Evaluation operators against brute force and the published confusion counts."""

import math
import random

import numpy as np

from riskloom.operators import evaluate


def scored(spark, pairs, parts=3):
    df = spark.createDataFrame([(i, y, s) for i, (y, s) in enumerate(pairs)],
                               "id long, label int, score double")
    return df.repartition(parts)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.35, 0.5, 0.9, None]))
             for _ in range(400)]
    kept = [(y, s) for y, s in pairs if s is not None]
    row = evaluate.roc_auc(scored(spark, pairs), "label", "score").collect()[0]
    assert math.isclose(row["auc"], brute_auc(kept), rel_tol=1e-12)
    assert row["positives"] == sum(y for y, _ in kept)


def test_auc_is_null_for_one_class(spark):
    row = evaluate.roc_auc(scored(spark, [(1, 0.2), (1, 0.4)]), "label", "score").collect()[0]
    assert row["auc"] is None and row["negatives"] == 0


def test_roc_curve_shape(spark):
    pairs = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.1)]
    rows = evaluate.roc_curve(scored(spark, pairs), "label", "score").orderBy("point").collect()
    assert [r["point"] for r in rows] == [0, 1, 2, 3]
    assert (rows[0]["fpr"], rows[0]["tpr"]) == (0.0, 0.0)
    assert (rows[-1]["fpr"], rows[-1]["tpr"]) == (1.0, 1.0)
    assert [r["threshold"] for r in rows[1:]] == [0.9, 0.5, 0.1]


def test_youden_prefers_highest_threshold_on_ties(spark):
    pairs = [(1, 0.8), (0, 0.6), (1, 0.4), (0, 0.2)]
    row = evaluate.youden_threshold(scored(spark, pairs), "label", "score").collect()[0]
    assert row["threshold"] == 0.8 and math.isclose(row["j"], 0.5)


def test_published_metrics_from_confusion_counts(spark):
    # Counts behind one published model evaluation (13,814 hold-out rows).
    tp, fp, fn, tn = 4646, 1512, 2261, 5395
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    df = spark.createDataFrame(rows, "label int, prediction int")
    m = evaluate.binary_metrics(df, "label", "prediction").collect()[0]
    assert (round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4),
            round(m["f1"], 4)) == (0.7269, 0.7545, 0.6727, 0.7112)
    cells = {(r["actual"], r["predicted"]): r["n"]
             for r in evaluate.confusion_matrix(df, "label", "prediction").collect()}
    assert cells == {(1, 1): tp, (0, 1): fp, (1, 0): fn, (0, 0): tn}


def test_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    m = evaluate.binary_metrics(df, "label", "prediction").collect()[0]
    assert (m["precision"], m["recall"], m["f1"], m["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_f1_cuts_are_exact_and_one_best(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 1), rng.random()) for _ in range(300)]
    rows = evaluate.f1_threshold(scored(spark, pairs), "label", "score").collect()
    assert sorted(r["cut"] for r in rows) == [i / 20 for i in range(2, 18)]
    assert 0.15 in [r["cut"] for r in rows]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["f1"] == max(r["f1"] for r in rows)


def test_softmax_and_log_loss(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 2.0]), (2, [1000.0, 0.0, -1000.0])],
                               "label int, logits array<double>")
    out = evaluate.softmax_argmax(df, "logits").collect()
    for r in out:
        assert math.isclose(sum(r["probs"]), 1.0, abs_tol=1e-12)
        assert r["probs"][r["predicted"]] == r["max_prob"]
    assert out[0]["predicted"] == 1
    loss = evaluate.log_loss(df, "label", "logits").collect()[0]["log_loss"]
    lse0 = math.log(math.exp(1) + 2 * math.exp(2))
    assert math.isclose(loss, ((lse0 - 1.0) + 2000.0) / 2, rel_tol=1e-12)


def test_classification_report_rows(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, pred int")
    rows = {r["row"]: r for r in evaluate.classification_report(df, "label", "pred").collect()}
    assert set(rows) == {"0", "1", "2", "accuracy", "macro avg", "weighted avg"}
    assert rows["2"]["precision"] == 0.0 and rows["2"]["support"] == 1
    assert rows["accuracy"]["f1"] == 0.5 and rows["accuracy"]["support"] == 4


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(500)]
    a = evaluate.roc_curve(scored(spark, pairs, 1), "label", "score").orderBy("point").collect()
    b = evaluate.roc_curve(scored(spark, pairs, 7), "label", "score").orderBy("point").collect()
    assert a == b


def test_compare_models_long_table(spark):
    df = spark.createDataFrame([(1, 0.9, None), (0, 0.2, 0.7), (1, 0.6, 0.4)],
                               "label int, a_score double, b_score double")
    rows = evaluate.compare_models(df, "label", ["a_score", "b_score"]).collect()
    assert len(rows) == 10
    assert {r["display_name"] for r in rows} == {"A Score", "B Score"}
    b_acc = [r["value"] for r in rows if r["model"] == "b_score" and r["metric"] == "accuracy"]
    assert b_acc == [0.0]


def test_class_curves_enclose_the_class_areas(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(0, 4)), [float(p) for p in np.round(rng.dirichlet([1, 1, 1]), 1)]) for _ in range(80)]
    df = spark.createDataFrame(rows, "label int, probs array<double>")
    areas = {r["class"]: r for r in evaluate.roc_one_vs_rest(df, "label", "probs", [0, 1, 2]).collect()}
    points = evaluate.class_roc_curves(df, "label", "probs", [0, 1, 2]).orderBy("class", "point").collect()
    for c, area in areas.items():
        own = [p for p in points if p["class"] == c]
        assert [p.point for p in own] == list(range(len(own))) and own[0].threshold is None
        assert [p.threshold for p in own[1:]] == sorted({r[1][c] for r in rows}, reverse=True)
        assert (own[-1].fp, own[-1].tp) == (area.negatives, area.positives)
        under = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(own, own[1:]))
        assert abs(under - area.auc) < 1e-9
