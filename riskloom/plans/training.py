"""Training jobs: the prepared table, splits, model fits, tuning and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.partitioning import materialize
from riskloom.operators import models, sampling
from riskloom.operators.boosting import fit_gradient_boosting, fit_newton_boosting
from riskloom.operators.forest import fit_forest
from riskloom.operators.linear import fit_logistic
from riskloom.operators.models import FeatureScaler
from riskloom.schemas import FEATURES
from riskloom.sources.tables import read_table

SEED = 42


def prepare_training_table(patients: DataFrame, test_size: float = 0.2,
                           seed: int = SEED) -> tuple[DataFrame, FeatureScaler]:
    """Raw extract -> (id, label, split, 14 standardized features) and the fitted scaler.

    Every row counts (repeats included).  Missing values take the exact
    median over all rows; each feature is then z-scored with the sample
    deviation; a seeded ceil(test_size·n) rows form the hold-out.
    """
    feats = models.feature_frame(patients)
    scaler = FeatureScaler.fit(feats, FEATURES, exact_median=True)
    scaled = scaler.transform(feats)
    split = sampling.split_random(scaled, "id", test_size, seed)
    return split.select("id", "label", "split", *FEATURES), scaler


def save_prepared(spark: SparkSession, prepared: DataFrame, scaler: FeatureScaler,
                  path: str) -> None:
    """Write the prepared table and the scaler's medians, means and deviations."""
    prepared.write.mode("overwrite").parquet(f"{path}/table")
    spark.createDataFrame([(scaler.to_json(),)], "scaler string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/scaler")


def prepare_training_data(spark: SparkSession, folder: str, output: str | None = None,
                          write: bool = True) -> DataFrame:
    """The standardized 14-feature training table with its seeded hold-out.

    Writes the table and the scaler's medians, means and deviations to
    ``output`` (a fresh folder under the checkpoint location by default) and
    returns the written table.
    """
    prepared, scaler = prepare_training_table(read_table(spark, folder, "patients"))
    if not write:
        return prepared
    target = output or _fresh(spark, "prepared")
    save_prepared(spark, prepared, scaler, target)
    return spark.read.parquet(f"{target}/table")


def _fresh(spark: SparkSession, name: str) -> str:
    import uuid

    from riskloom.session import scratch_path

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def _prepared(spark: SparkSession, folder: str, for_jvm: bool = True) -> DataFrame:
    """The prepared table as a training input: lineage cut, cached, right-sized.

    MLlib fits get partitions spread over the cores; the Python histogram
    passes of second-order boosting get fewer, larger ones.
    """
    return materialize(spark, prepare_training_data(spark, folder, write=False), for_jvm=for_jvm)


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 20% hold-out over the prepared rows."""
    df = models.feature_frame(read_table(spark, folder, "patients"))
    return sampling.split_random(df, "id", 0.2, SEED).select("id", "label", "split")


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 20% hold-out within each outcome class."""
    df = models.feature_frame(read_table(spark, folder, "patients"))
    return sampling.split_stratified(df, "id", "label", 0.2, SEED).select("id", "label", "split")


def stratified_kfold(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Fold numbers that keep the class shares in every fold."""
    df = models.feature_frame(read_table(spark, folder, "patients"))
    return sampling.stratified_kfold(df, "id", "label", k, SEED).select("id", "label", "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights and the positive-class weight."""
    return sampling.class_weights(read_table(spark, folder, "patients"), "cardio")


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared train and test parts stacked again."""
    prepared = _prepared(spark, folder).select("id", "label", "split")
    return sampling.union_splits(prepared.where(F.col("split") == "train"),
                                 prepared.where(F.col("split") == "test"))


# ---------------------------------------------------------------- single fits

def train_logistic(spark: SparkSession, folder: str, C: float = 1.0,
                   penalty: str = "l2") -> DataFrame:
    """Coefficients of a penalised logistic regression on the training rows."""
    train = _prepared(spark, folder).where(F.col("split") == "train")
    n = train.count()
    model = models.fit_pipeline(train, models.logistic(C, penalty, n))
    train.unpersist()
    return models.logistic_terms(model)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out scores of a 200-tree forest (depth 10, split 5, sqrt features)."""
    prepared = _prepared(spark, folder)
    model = fit_forest(prepared.where(F.col("split") == "train"), FEATURES, n_trees=200, max_depth=10, min_split=5, seed=SEED)
    return model.transform(prepared.where(F.col("split") == "test")).select(
        "id", "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def train_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out scores of log-loss boosting (100 trees, rate 0.1, depth 5)."""
    prepared = _prepared(spark, folder)
    model, = fit_gradient_boosting(prepared.where(F.col("split") == "train"), FEATURES, 100, 0.1, 5, seed=SEED)
    return model.transform(prepared.where(F.col("split") == "test")).select(
        "id", "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importances of the forest fitted on the training rows, ranked."""
    train = _prepared(spark, folder).where(F.col("split") == "train")
    ranked = fit_forest(train, FEATURES, n_trees=200, max_depth=10, min_split=5, seed=SEED).importances()
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


# Logistic grid of the cross-validated tuning: C slowest, then the penalty.
LOGISTIC_GRID = models.grid(C=[0.01, 0.1, 1.0, 10.0], penalty=["l1", "l2"])


def grid_search_cv(spark: SparkSession, folder: str, k: int = 5,
                   candidates: list[dict] | None = None, save_path: str | None = None) -> DataFrame:
    """Mean and deviation of fold AUC per logistic candidate, ranked.

    The best one, fitted on all training rows, is saved as text in ``save_path`` (a fresh
    folder in the checkpoint location by default).
    """
    cands = LOGISTIC_GRID if candidates is None else candidates
    save_path = save_path or _fresh(spark, "grid-best")
    train = _prepared(spark, folder).where(F.col("split") == "train")
    folded = sampling.stratified_kfold(train, "id", "label", k, SEED).cache()
    fitted = fit_logistic(folded, FEATURES, [(p["C"], p["penalty"]) for p in cands], fold="fold", left_out=(*range(k), None))
    results = models.rank_candidates(cands, models.fold_aucs(
        folded, [own[:k] for own in fitted], lambda model, rows: model.transform(rows, "score")))
    best = next(i for i, r in enumerate(results) if r["rank"] == 1)
    spark.createDataFrame([(fitted[best][k].to_json(),)], "model string").coalesce(1) \
        .write.mode("overwrite").text(save_path)
    folded.unpersist()
    rows = [(r["candidate"], {k2: str(v) for k2, v in r["params"].items()}, r["mean_auc"],
             r["std_auc"], r["rank"]) for r in results]
    return spark.createDataFrame(rows, "candidate int, params map<string,string>, "
                                       "mean_auc double, std_auc double, rank int")


def train_newton_boosting(spark: SparkSession, folder: str, n_trees: int = 100,
                          rate: float = 0.1, max_depth: int = 3, subsample: float = 1.0,
                          pos_weight: float = 1.0) -> DataFrame:
    """Hold-out scores of second-order boosted trees (L2 leaf penalty 1, margin from 0)."""
    prepared = _prepared(spark, folder, for_jvm=False)
    model = fit_newton_boosting(prepared.where(F.col("split") == "train"), FEATURES, "label", "id",
                                n_trees, rate, max_depth, subsample, pos_weight, seed=SEED)
    test = prepared.where(F.col("split") == "test")
    scored = model.transform(test)
    return scored.select("id", "label", "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def _smote(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    train = _prepared(spark, folder).where(F.col("split") == "train").drop("split")
    out = sampling.smote(train, "id", "label", FEATURES, k=5, seed=SEED, exact=exact)
    return out.select("id", "label", "synthetic", *FEATURES)


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows plus synthetic minority rows between exact nearest neighbours."""
    return _smote(spark, folder, exact=True)


def smote_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """The same oversampling with neighbours from a multi-probe pivot search."""
    return _smote(spark, folder, exact=False)


def select_features(df: DataFrame, features: list[str], method: str = "rfe",
                    n_features: int = 10, seed: int = SEED,
                    first: dict[str, float] | None = None) -> list[tuple[str, float, bool]]:
    """(feature, importance of the first fit, kept) by forest importance.

    'importance' keeps features at or above the median importance; 'rfe'
    refits without the weakest feature until ``n_features`` remain.  Each fit
    is a distributed forest fit on the cached input.  ``first`` holds the importances of
    all features where an earlier call has fitted them.
    """
    data = df.cache()

    def importances(of: list[str]) -> dict[str, float]:
        return dict(fit_forest(data, of, n_trees=100, max_depth=10, min_split=5, seed=seed).importances())

    first = first or importances(features)
    if method == "importance":
        vals = sorted(first.values())
        mid = len(vals) // 2
        median = vals[mid] if len(vals) % 2 else (vals[mid - 1] + vals[mid]) / 2
        kept = {f for f, v in first.items() if v >= median}
    else:
        kept = list(features)
        current = first
        while len(kept) > n_features:
            weakest = min(kept, key=lambda f: (current.get(f, 0.0), f))
            kept.remove(weakest)
            if len(kept) > n_features:
                current = importances(kept)
        kept = set(kept)
    data.unpersist()
    return [(f, float(first.get(f, 0.0)), f in kept) for f in features]


def feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Forest-importance feature choice under both methods (median and recursive)."""
    data = _prepared(spark, folder)
    rows, first = [], None
    for method in ("importance", "rfe"):
        chosen = select_features(data, FEATURES, method, first=first)
        first = {f: v for f, v, _ in chosen}
        rows += [(method, *c) for c in chosen]
    return spark.createDataFrame(rows, "method string, feature string, importance double, "
                                       "kept boolean")


def model_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Scores of a fitted bundle before saving and after loading it back."""
    import uuid

    from riskloom.operators.models import ModelBundle, load_serving_model
    from riskloom.session import scratch_path

    raw = models.feature_frame(read_table(spark, folder, "patients"))
    scaler = FeatureScaler.fit(raw, FEATURES)
    data = scaler.transform(raw).cache()
    n = data.count()
    model = models.fit_pipeline(data, models.logistic(1.0, "l2", n, max_iter=1000, tol=1e-8))
    bundle = ModelBundle(model, scaler, 0.5, "pipeline", "logistic_regression")
    target = path or scratch_path(spark, f"bundle-{uuid.uuid4().hex}")
    bundle.save(spark, f"{target}/model")
    loaded = load_serving_model(spark, target)
    before = bundle.score(raw, "score_before").select("id", "score_before")
    after = loaded.score(raw, "score_after").select(F.col("id").alias("_id"), "score_after")
    # Pair rows by position within id: copies of a record score identically.
    keyed_b = before.withColumn("_n", F.row_number().over(
        Window.partitionBy("id").orderBy("score_before")))
    keyed_a = after.withColumn("_n", F.row_number().over(
        Window.partitionBy("_id").orderBy("score_after")))
    joined = keyed_b.join(keyed_a, (keyed_b["id"] == keyed_a["_id"])
                          & (keyed_b["_n"] == keyed_a["_n"]))
    data.unpersist()
    return joined.select("id", "score_before", "score_after",
                         F.lit(float(loaded.threshold)).alias("threshold_after"))


def shap_tree(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tree Shapley attributions of the boosted model's margin, half the log-odds, for the hold-out rows.

    The model is saved as text in ``path`` (a fresh folder in the checkpoint location by default).
    """
    from riskloom.operators import explain

    prepared = _prepared(spark, folder)
    model, = fit_gradient_boosting(prepared.where(F.col("split") == "train"), FEATURES, 100, 0.1, 5, seed=SEED)
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1) \
        .write.mode("overwrite").text(path or _fresh(spark, "gbt"))
    return explain.shap_tree(prepared.where(F.col("split") == "test"), "id", FEATURES,
                             explain.attribution_nodes(model.trees), [0.5] * len(model.trees))


def explain_forest(spark: SparkSession, folder: str, n_trees: int = 30, max_depth: int = 6,
                   output: str | None = None) -> DataFrame:
    """Attributions of a forest's probability for the hold-out rows, against all training rows.

    Writes the model, and the features ranked by mean absolute attribution, under ``output``
    (a fresh folder in the checkpoint location by default).
    """
    from riskloom.operators import background_shap, explain

    target = output or _fresh(spark, "explained-forest")
    prepared = _prepared(spark, folder)
    train, test = (prepared.where(F.col("split") == part) for part in ("train", "test"))
    model = models.fit_pipeline(train, models.random_forest(n_trees, max_depth, 5, "sqrt", SEED))
    model.stages[-1].save(f"{target}/forest")
    trees, weights = explain.tree_nodes_from_saved(spark, f"{target}/forest", classification=True)
    explained = background_shap.shap_background(
        test, "id", FEATURES, trees, [w / sum(weights) for w in weights], train, "probability")
    explained.write.parquet(f"{target}/attributions")
    explained = spark.read.parquet(f"{target}/attributions")
    explain.shap_summary(explained).write.parquet(f"{target}/ranking")
    return explained


# The network decides only if its accuracy on the checking fold beats the class shares' by so many standard errors.
CLEAR = 2.0


def train_multiclass_kfold(spark: SparkSession, folder: str, k: int = 5, seed: int = 2019, hidden: int = 32,
                           epochs: int = 6, output: str | None = None) -> DataFrame:
    """Out-of-fold class probabilities of one softmax network per fold over labelled vectors.

    Vectors of the most common length with a label are kept; folds keep the class shares;
    each fold's rows are scored without them.  One of the other folds is not trained on: it
    picks the network's best epoch, and tells whether the network is clearly more accurate
    than the class shares alone.  If it isn't, as with vectors that say nothing about the
    label, the shares are returned.  The figures of all epochs are written to
    ``output``/epochs (a fresh folder in the checkpoint location by default).
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from riskloom.operators import networks

    emb = read_table(spark, folder, "embeddings")
    usable = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
    width_row = usable.groupBy(F.size("embedding").alias("w")).count() \
        .orderBy(F.col("count").desc(), F.col("w").desc()).limit(1).collect()
    if not width_row:
        return spark.createDataFrame([], "vec_id bigint, label int, fold int, probs array<double>, predicted int")
    width = width_row[0]["w"]
    n_classes = usable.agg(F.max("label")).collect()[0][0] + 1
    data = usable.where(F.size("embedding") == width).select(
        "vec_id", "label", array_to_vector(F.transform(
            "embedding", lambda v: F.coalesce(F.nanvl(v.cast("double"), F.lit(0.0)), F.lit(0.0)))).alias("features"))
    folded = materialize(spark, sampling.stratified_kfold(data, "vec_id", "label", k, seed), for_jvm=True)
    trained = networks.train_folds(folded, {f: (f + 1) % k for f in range(k)}, [width, hidden, n_classes], epochs, seed,
                                   left_out={f: f for f in range(k)})
    spark.createDataFrame([row for t in trained for row in t.history], networks.HISTORY) \
        .write.parquet(f"{output or _fresh(spark, 'multiclass')}/epochs")

    counts: dict[int, dict[int, int]] = {f: {} for f in range(k)}
    for r in folded.groupBy("fold", "label").count().collect():
        counts[r["fold"]][r["label"]] = r["count"]
    parts = []
    for t in trained:
        others = [sum(counts[f].get(c, 0) for f in range(k) if f != t.fold) for c in range(n_classes)]
        _, _, n, _, accuracy, _ = t.best
        frequent = counts[(t.fold + 1) % k].get(others.index(max(others)), 0) / max(n, 1)
        error = (max(frequent * (1 - frequent), 1 / max(n, 1)) / max(n, 1)) ** 0.5
        own = folded.where(F.col("fold") == t.fold)
        if accuracy > frequent + CLEAR * error:
            scored = t.model.transform(own).withColumn("probs", vector_to_array("probability"))
        else:
            scored = own.withColumn("probs", F.array(*[F.lit(n / max(1, sum(others))) for n in others]))
        parts.append(scored.select("vec_id", "label", "fold", "probs"))
    out = sampling.union_splits(*parts)
    return out.select("vec_id", F.col("label").cast("int"), F.col("fold").cast("int"), "probs",
                      (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("predicted"))


def drop_nan_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vectors without NULL or NaN elements, ready for training."""
    from riskloom.operators.prepare import drop_nan_vectors as keep_clean

    return keep_clean(read_table(spark, folder, "embeddings"), "embedding")
