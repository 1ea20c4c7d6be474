"""Evaluation of scored records: confusion counts, metrics, ROC, thresholds.

All operators take a scored frame plus column names and an optional ``by``
list (model, fold, split), so one pass evaluates many models at once.  ROC
work runs on per-score counts with a bucketed running sum, never a
single-task window over raw rows.
"""

from __future__ import annotations

from decimal import Decimal
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import display_name, safe_ratio
from riskloom.functions.ranking import running_totals


def _by(by: list[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes=(0, 1),
                     by: list[str] | None = None) -> DataFrame:
    """Counts per (actual, predicted) over the class grid, zero cells included."""
    by = _by(by)
    cells = [(a, p) for a in classes for p in classes]
    aggs = [F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{i}")
            for i, (a, p) in enumerate(cells)]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                        F.col(f"c{i}").cast("long").alias("n")) for i, (a, p) in enumerate(cells)]
    return wide.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")


def _binary_counts(label: Column, predicted: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.count_if((label == 1) & (predicted == 1)).alias("tp"),
            F.count_if((label == 0) & (predicted == 1)).alias("fp"),
            F.count_if((label == 1) & (predicted == 0)).alias("fn"),
            F.count_if((label == 0) & (predicted == 0)).alias("tn")]


def _metrics_from_counts(df: DataFrame, keep: list[str]) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return df.select(*keep, F.col("n").cast("long").alias("n"),
                     safe_ratio(tp + tn, F.col("n")).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"),
                     safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def binary_metrics(df: DataFrame, label: str, prediction: str,
                   by: list[str] | None = None) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 (0 when undefined)."""
    by = _by(by)
    aggs = _binary_counts(F.col(label), F.col(prediction))
    counts = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return _metrics_from_counts(counts, by)


def attach(df: DataFrame, small: DataFrame, by: list[str]) -> DataFrame:
    """Join per-group totals onto rows; with no groups, a one-row table is broadcast."""
    if by:
        return df.join(small, by, "inner")
    key = "_one_group"
    return df.withColumn(key, F.lit(0)).join(
        F.broadcast(small.withColumn(key, F.lit(0))), key).drop(key)


def _rate(x: str, total: str) -> Column:
    return F.when(F.col(total) > 0, F.col(x) / F.col(total))


def _score_counts(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    return (df.where(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).cast("double").alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg"))
            .withColumn("one", F.lit(1)))


def roc_curve(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """ROC points: (0,0) first, then one point per distinct score, descending.

    ``tp``/``fp`` count rows scoring at least the threshold; the rates divide
    by the class totals (NULL when a class is absent).  Collinear points stay.
    """
    by = _by(by)
    counts = _score_counts(df, label, score, by)
    cum = running_totals(counts, "threshold", ["pos", "neg", "one"], descending=True,
                         partition_by=by)
    totals = cum.groupBy(*by).agg(F.max("cum_pos").alias("P"), F.max("cum_neg").alias("N"))
    points = attach(cum, totals, by)
    curve = points.select(*by, F.col("cum_one").cast("int").alias("point"), "threshold",
                          F.col("cum_neg").cast("long").alias("fp"),
                          F.col("cum_pos").cast("long").alias("tp"), "P", "N")
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"),
                           "P", "N")
    both = curve.unionByName(origin)
    return both.select(*by, "point", "threshold", "fp", "tp",
                       _rate("fp", "N").alias("fpr"), _rate("tp", "P").alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half), with class counts.

    Per distinct score s with p positives and q negatives, the area gained is
    q·(positives scoring above s + p/2) / (P·N): one running sum and one sum.
    """
    by = _by(by)
    counts = _score_counts(df, label, score, by)
    cum = running_totals(counts, "threshold", ["pos"], descending=True, partition_by=by)
    area = cum.withColumn("a", F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0))
    agg = [F.sum("a").alias("area"), F.sum("pos").alias("positives"),
           F.sum("neg").alias("negatives")]
    res = area.groupBy(*by).agg(*agg) if by else area.agg(*agg)
    p, n = F.col("positives"), F.col("negatives")
    return res.select(*by, F.when((p > 0) & (n > 0), F.col("area") / (p * n)).alias("auc"),
                      F.coalesce(p, F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(n, F.lit(0)).cast("long").alias("negatives"))


def youden_threshold(df: DataFrame, label: str, score: str,
                     by: list[str] | None = None) -> DataFrame:
    """The ROC point maximising TPR − FPR, the highest threshold on ties.

    j is compared exactly in integers as tp·N − fp·P.
    """
    by = _by(by)
    counts = _score_counts(df, label, score, by)
    cum = running_totals(counts, "threshold", ["pos", "neg"], descending=True, partition_by=by)
    totals = cum.groupBy(*by).agg(F.max("cum_pos").alias("P"), F.max("cum_neg").alias("N"))
    pts = attach(cum, totals, by)
    key = F.struct((F.col("cum_pos").cast("decimal(38,0)") * F.col("N")
                    - F.col("cum_neg").cast("decimal(38,0)") * F.col("P")).alias("jj"),
                   F.col("threshold").alias("t"))
    agg = [F.max_by(F.struct("threshold", "cum_pos", "cum_neg", "P", "N"), key).alias("b")]
    best = pts.groupBy(*by).agg(*agg) if by else pts.agg(*agg)
    tpr = F.when(F.col("b.P") > 0, F.col("b.cum_pos") / F.col("b.P"))
    fpr = F.when(F.col("b.N") > 0, F.col("b.cum_neg") / F.col("b.N"))
    return best.select(*by, F.col("b.threshold").alias("threshold"), tpr.alias("tpr"),
                       fpr.alias("fpr"), (tpr - fpr).alias("j"))


def f1_cuts(low: int = 2, high: int = 17, denominator: int = 20) -> list[float]:
    """The cut grid i/denominator, written exactly (0.15, not 0.15000000000000002)."""
    return [i / denominator for i in range(low, high + 1)]


def f1_threshold(df: DataFrame, label: str, score: str, cuts: list[float] | None = None,
                 by: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 at each cut (score >= cut) in one scan; mark the best.

    The best cut has the highest F1, the lowest cut on ties.
    """
    by = _by(by)
    cuts = f1_cuts() if cuts is None else cuts
    y, s = F.col(label), F.col(score)
    aggs = []
    for i, c in enumerate(cuts):
        aggs += [F.count_if((y == 1) & (s >= c)).alias(f"tp{i}"),
                 F.count_if((y == 0) & (s >= c)).alias(f"fp{i}"),
                 F.count_if((y == 1) & (s < c)).alias(f"fn{i}")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("cut"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn")) for i, c in enumerate(cuts)])).alias("r")) \
        .select(*by, "r.*")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    scored = rows.select(*by, "cut", precision.alias("precision"), recall.alias("recall")) \
        .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    # At most len(cuts) rows per group: a bounded window.
    w = Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("cut").asc())
    return scored.withColumn("best", F.row_number().over(w) == 1)


# ---------------------------------------------------------------- multi-class

def softmax_argmax(df: DataFrame, logits: str, out_probs: str = "probs",
                   out_pred: str = "predicted", out_max: str = "max_prob") -> DataFrame:
    """Softmax probabilities, the top class (smallest index on ties) and its probability."""
    x = F.col(logits)
    m = F.array_max(x)
    exps = F.transform(x, lambda v: F.exp(v.cast("double") - m))
    df = df.withColumn("_exps", exps).withColumn(
        "_z", F.aggregate("_exps", F.lit(0.0), lambda acc, v: acc + v))
    df = df.withColumn(out_probs, F.transform("_exps", lambda v: v / F.col("_z")))
    df = df.withColumn(out_pred, (F.array_position(x, m) - 1).cast("int"))
    return df.withColumn(out_max, F.element_at(F.col(out_probs), F.col(out_pred) + 1)) \
        .drop("_exps", "_z")


def cross_entropy(logits: Column, label: Column) -> Column:
    """−ln softmax(logits)[label], computed as log-sum-exp minus the label's logit."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return lse - F.try_element_at(logits, label + 1)


def log_loss(df: DataFrame, label: str, logits: str, by: list[str] | None = None) -> DataFrame:
    """n and mean cross-entropy of the softmax of ``logits`` against ``label``."""
    by = _by(by)
    ce = cross_entropy(F.col(logits), F.col(label))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(ce).alias("log_loss")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows.

    Classes are the values seen as label or prediction; the pair counts are a
    classes × classes table, so everything after the first group-by is small.
    """
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    classes = pairs.select(F.col("y").alias("c")).union(pairs.select(F.col("p").alias("c"))) \
        .distinct()
    support = pairs.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("pred_n"))
    correct = pairs.where(F.col("y") == F.col("p")).select(F.col("y").alias("c"),
                                                           F.col("n").alias("tp"))
    per = (classes.join(support, "c", "left").join(predicted, "c", "left")
           .join(correct, "c", "left").fillna(0, ["support", "pred_n", "tp"]))
    precision = safe_ratio(F.col("tp"), F.col("pred_n"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    per = per.select("c", precision.alias("precision"), recall.alias("recall"), "support", "tp") \
        .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    summary = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                      F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                      F.avg("f1").alias("mf"),
                      F.sum(F.col("precision") * F.col("support")).alias("wp"),
                      F.sum(F.col("recall") * F.col("support")).alias("wr"),
                      F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = safe_ratio(F.col("correct"), F.col("total"))
    tot = F.col("total")
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), tot.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), tot.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), safe_ratio(F.col("wp"), tot).alias("precision"),
                 safe_ratio(F.col("wr"), tot).alias("recall"), safe_ratio(F.col("wf"), tot)
                 .alias("f1"), tot.alias("support")))).alias("r")).select("r.*")
    rows = per.select(F.col("c").cast("string").alias("row"), "precision", "recall", "f1",
                      "support")
    return rows.unionByName(extra).select("row", "precision", "recall", "f1",
                                          F.col("support").cast("long").alias("support"))


def _against_the_rest(df: DataFrame, label: str, probs: str, classes: list[int]) -> DataFrame:
    """One row per row and class: the class's probability ``p``, and whether the row is in it (``is_pos``)."""
    return df.select(F.col(label).alias("y"), F.posexplode(probs).alias("cls", "p")) \
        .where(F.col("cls").isin(*classes)) \
        .select(F.col("cls").cast("int").alias("class"), "p",
                (F.col("y") == F.col("cls")).cast("int").alias("is_pos"))


def class_roc_curves(df: DataFrame, label: str, probs: str, classes: list[int], decimals: int = 12) -> DataFrame:
    """The points of each class's ROC curve against all other classes; scores are rounded to ``decimals``."""
    long = _against_the_rest(df, label, probs, classes).withColumn("p", F.round("p", decimals))
    return roc_curve(long, "is_pos", "p", by=["class"])


def roc_one_vs_rest(df: DataFrame, label: str, probs: str, classes: list[int]) -> DataFrame:
    """AUC of each class's probability against all other classes, and their macro mean."""
    auc = roc_auc(_against_the_rest(df, label, probs, classes), "is_pos", "p", by=["class"])
    spark = df.sparkSession
    grid = spark.range(len(classes)).select(
        F.element_at(F.array(*[F.lit(int(c)) for c in classes]), (F.col("id") + 1).cast("int"))
        .alias("class"))
    out = grid.join(auc, "class", "left").select(
        "class", "auc", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))
    # One row per class: a bounded window.
    return out.withColumn("macro_auc", F.avg("auc").over(Window.partitionBy()))


def fold_summary(df: DataFrame, fold: str, label: str, prediction: str, logits: str,
                 epoch: str | None = None) -> DataFrame:
    """Per fold: n, accuracy and log loss; ``best`` marks the most accurate fold (smallest wins ties).

    With a column ``epoch``, a fold is judged at its most accurate epoch (the earliest on
    ties), which is returned as well.
    """
    keys = [fold, epoch] if epoch else [fold]
    per = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(cross_entropy(F.col(logits), F.col(label))).alias("log_loss"))
    if epoch:
        peak = Window.partitionBy(fold).orderBy(F.col("accuracy").desc(), F.col(epoch).asc())
        per = per.withColumn("_peak", F.row_number().over(peak)).where("_peak = 1").drop("_peak")
    w = Window.partitionBy().orderBy(F.col("accuracy").desc(), F.col(fold).asc())
    return per.withColumn("best", F.row_number().over(w) == 1)


def compare_models(df: DataFrame, label: str, scores: list[str], cut: float = 0.5) -> DataFrame:
    """Model × metric table (accuracy, precision, recall, F1 at ``cut``, AUC).

    Each model is evaluated on the rows where its score is present; the score
    columns are unpivoted so one grouped pass serves every model.
    """
    long = df.select(F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("model"), F.col(s).cast("double").alias("score"))
        for s in scores])).alias("m")).select("label", "m.model", "m.score") \
        .where(F.col("score").isNotNull())
    long = long.withColumn("pred", (F.col("score") >= cut).cast("int"))
    metrics = binary_metrics(long, "label", "pred", by=["model"])
    auc = roc_auc(long, "label", "score", by=["model"]).select("model", "auc")
    spark = df.sparkSession
    models = spark.createDataFrame([(s, i) for i, s in enumerate(scores)], "model string, pos int")
    wide = models.join(metrics, "model", "left").join(auc, "model", "left")
    names = ["accuracy", "precision", "recall", "f1", "auc"]
    return wide.select("model", "pos", display_name("model").alias("display_name"), F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                  for m in names])).alias("x")).select("model", "display_name", "x.metric",
                                                       "x.value")


def calibration_curve(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Records, positives, mean score and observed rate in each of ``bins`` equal parts of [0, 1].

    A score on a border belongs to the bin above it, and 1 to the last bin.  Empty bins are kept.
    """
    s = F.col(score)
    near = F.floor(s * bins)  # may be off by one where the product is rounded
    own = near - (s < near / bins).cast("int") + (s >= (near + 1) / bins).cast("int")
    filled = (df.where(s.isNotNull()).groupBy(F.least(own, F.lit(bins - 1)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"),
                   F.avg(s).alias("mean_score")))
    every = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every.join(filled, "bin", "left").select(
        "bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("positives", F.lit(0)).alias("positives"), "mean_score",
        (F.col("positives") / F.col("n")).alias("observed_rate"))


def threshold_costs(curve: DataFrame, fp_cost: float = 1, fn_cost: float = 5) -> DataFrame:
    """Expected cost per record at each point of an ROC curve, with the cheapest point marked.

    Costs are compared as exact decimals; the smallest point wins a tie.
    """
    alarm, miss = F.lit(Decimal(str(fp_cost))), F.lit(Decimal(str(fn_cost)))
    # The positives are as many at every point, so they don't matter for the choice.
    relative = alarm * F.col("fp") - miss * F.col("tp")
    totals = curve.agg(F.max("fp").alias("negatives"), F.max("tp").alias("positives"),
                       F.min_by("point", F.struct(relative.alias("cost"), "point")).alias("best")).first()
    fn = F.lit(totals["positives"]).cast("bigint") - F.col("tp")
    records = (totals["negatives"] or 0) + (totals["positives"] or 0)
    return curve.select("point", "threshold", "fp", fn.alias("fn"), F.try_divide(
        (alarm * F.col("fp") + miss * fn).cast("double"), F.lit(float(records))).alias("expected_cost"),
        (F.col("point") == F.lit(totals["best"])).alias("best"))
