"""Model fitting, scoring and persistence on MLlib.

Fitted state that scoring needs (medians, means, deviations, feature order,
threshold, calibration) travels with the model in one bundle folder written
through Spark, so it can live on any shared file system the cluster uses.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import clip, nan_to_null
from riskloom.operators import prepare
from riskloom.operators.boosting import BoostedTrees
from riskloom.operators.forest import Forest
from riskloom.operators.linear import LinearModel
from riskloom.schemas import FEATURES



# ------------------------------------------------------------------ features

def feature_frame(df: DataFrame, key: str = "id", label: str = "cardio",
                  category: str = "bp_category_encoded") -> DataFrame:
    """id, label and the 14 model inputs as doubles (NaN as NULL, category coded or NULL)."""
    d = prepare.encode_ordinal(df, category, "null", out="bp_category_numeric")
    cols = [F.col(key).alias("id"), F.col(label).cast("int").alias("label")]
    cols += [nan_to_null(F.col(f).cast("double")).alias(f) for f in FEATURES]
    return d.select(*cols)


@dataclass
class FeatureScaler:
    """Median imputation followed by z-scoring, with statistics fitted once."""

    features: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features: list[str] | None = None,
            exact_median: bool = True) -> FeatureScaler:
        feats = list(features or FEATURES)
        medians = (prepare.fit_medians_exact(df, feats) if exact_median
                   else prepare.fit_medians_approx(df, feats))
        filled = prepare.fill_with(df.select(*feats), medians)
        stats = prepare.fit_standardizer(filled, feats, ddof=1)
        return cls(feats, medians, {f: stats[f][0] for f in feats},
                   {f: stats[f][1] for f in feats})

    def transform(self, df: DataFrame) -> DataFrame:
        filled = prepare.fill_with(df, self.medians)
        return prepare.standardize(filled, {f: (self.means[f], self.stds[f])
                                            for f in self.features})

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "medians": self.medians,
                           "means": self.means, "stds": self.stds})

    @classmethod
    def from_json(cls, text: str) -> FeatureScaler:
        d = json.loads(text)
        return cls(d["features"], d["medians"], d["means"], d["stds"])


def assembler(features: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features or FEATURES), outputCol="features",
                           handleInvalid="keep")


# ---------------------------------------------------------------- estimators

def logistic(C: float = 1.0, penalty: str = "l2", n_rows: int = 1, max_iter: int = 1000,
             weight_col: str | None = None, tol: float = 1e-10) -> LogisticRegression:
    """Logistic regression minimising C·Σ log-loss + penalty, in MLlib's scaling.

    MLlib minimises the mean loss plus regParam·penalty, so regParam = 1/(C·n);
    the intercept is not penalised and features are not re-standardised.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol,
                            regParam=1.0 / (float(C) * max(int(n_rows), 1)),
                            elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            standardization=False, fitIntercept=True, family="binomial")
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def random_forest(n_trees: int = 200, max_depth: int | None = 10, min_split: int = 5,
                  max_features: str = "sqrt", seed: int = 42,
                  weight_col: str | None = None) -> RandomForestClassifier:
    """Random forest; a minimum split size s maps to at least ceil(s/2) rows per leaf."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=n_trees,
                                maxDepth=30 if max_depth is None else max_depth,
                                minInstancesPerNode=max(1, -(-int(min_split) // 2)),
                                featureSubsetStrategy=max_features, seed=seed)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def gradient_boosting(n_trees: int = 100, rate: float = 0.1, max_depth: int = 5,
                      subsample: float = 1.0, seed: int = 42,
                      weight_col: str | None = None) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=n_trees, stepSize=rate,
                        maxDepth=max_depth, subsamplingRate=subsample, seed=seed,
                        lossType="logistic")
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt


def fit_pipeline(train: DataFrame, estimator, features: list[str] | None = None) -> PipelineModel:
    return Pipeline(stages=[assembler(features), estimator]).fit(train)


def class1_probability(model, df: DataFrame, out: str = "probability") -> DataFrame:
    """Score with a fitted pipeline; keep the input columns plus the class-1 probability."""
    scored = model.transform(df)
    return scored.select(*df.columns, vector_to_array(F.col("probability"))[1].alias(out))


def logistic_terms(model: PipelineModel, features: list[str] | None = None) -> DataFrame:
    """(term, coefficient) for each feature and the intercept of a fitted logistic pipeline."""
    lr = model.stages[-1]
    feats = list(features or FEATURES)
    coefs = lr.coefficients.toArray().tolist()
    rows = [(f, float(c)) for f, c in zip(feats, coefs)] + [("intercept", float(lr.intercept))]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_importances(model, features: list[str] | None = None) -> list[tuple[str, float]]:
    """Named impurity importances of a fitted tree model, descending; [] without them."""
    stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    if not hasattr(stage, "featureImportances"):
        return []
    feats = list(features or FEATURES)
    imp = stage.featureImportances.toArray().tolist()
    return sorted(zip(feats, imp), key=lambda t: (-t[1], t[0]))


# ----------------------------------------------------------- cross-validation

# Scores are ranked inside so many equal ranges of [0, 1].
SCORE_RANGES = 1024


def fold_aucs(data: DataFrame, fitted: list[list], score, fold_col: str = "fold") -> list[list[float | None]]:
    """Per candidate, the AUC of each fold by the model that has not seen it; ``score(model, rows)`` adds ``score``.

    All folds of all candidates are ranked after one shuffle, range by range; the ranges' totals,
    a bounded table, then give the exact area, ties counting half.
    """
    parts = []
    for fold in range(len(fitted[0])):
        rows = data.where(F.col(fold_col) == fold)
        for c, by_fold in enumerate(fitted):
            rows = score(by_fold[fold], rows).withColumnRenamed("score", f"_score_{c}")
        parts.append(rows.select(F.lit(fold).alias("fold"), (F.col("label") == 1).cast("int").alias("label"), F.posexplode(
            F.array(*[F.col(f"_score_{c}").cast("double") for c in range(len(fitted))])).alias("candidate", "score")))
    group = ["candidate", "fold", "range"]
    counts = reduce(DataFrame.unionByName, parts).where("label is not null and score is not null") \
        .withColumn("range", F.floor(F.col("score") * SCORE_RANGES)).repartition(*group) \
        .groupBy(*group, "score").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    above = F.sum("pos").over(Window.partitionBy(*group).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    ranges = counts.withColumn("area", F.col("neg") * (above - F.col("pos") / 2)).groupBy(*group).agg(
        F.sum("area").alias("area"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).toPandas()
    found = {}
    for key, own in ranges.sort_values("range", ascending=False).groupby(["candidate", "fold"]):
        positives, negatives = int(own["pos"].sum()), int(own["neg"].sum())
        if positives and negatives:
            area = (own["area"] + own["neg"] * (own["pos"].cumsum() - own["pos"])).sum()
            found[key] = float(area) / (positives * negatives)
    return [[found.get((c, fold)) for fold in range(len(by_fold))] for c, by_fold in enumerate(fitted)]


def rank_candidates(candidates: list[dict], by_candidate: list[list[float | None]]) -> list[dict]:
    """Mean and deviation of each candidate's fold AUCs, and its rank; the earliest comes first on ties."""
    out = []
    for ci, (params, found) in enumerate(zip(candidates, by_candidate)):
        aucs = [a for a in found if a is not None]
        mean = sum(aucs) / len(aucs) if aucs else None
        std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
        out.append({"candidate": ci + 1, "params": params, "mean_auc": mean, "std_auc": std})
    ranked = sorted(out, key=lambda r: (-(r["mean_auc"] if r["mean_auc"] is not None else -1),
                                        r["candidate"]))
    for i, r in enumerate(ranked):
        r["rank"] = i + 1
    return out


def grid(**axes) -> list[dict]:
    """Candidates of a parameter grid; the first axis varies slowest."""
    out = [{}]
    for name, values in axes.items():
        out = [{**c, name: v} for c in out for v in values]
    return out


# ------------------------------------------------------------------ bundles

# Models that are saved as text: trees boosted to second and first order, forests and logistic regressions.
OWN_MODELS = {"boosted": BoostedTrees, "gradient": BoostedTrees, "forest": Forest, "linear": LinearModel}


@dataclass
class ModelBundle:
    """A fitted model with everything scoring needs: scaler, feature order, threshold.

    ``kind`` is 'pipeline' (an MLlib PipelineModel), one of ``OWN_MODELS``, or
    'ensemble' (a list of bundles with the same scaler, whose probabilities are averaged).  ``calibration`` optionally
    maps the probability, or with ``"on": "margin"`` the model's ``decision``,
    through a sigmoid {a, b} fitted on held-out scores, and ``isotonic`` maps the
    probability through a nondecreasing curve.
    """

    model: object
    scaler: FeatureScaler
    threshold: float = 0.5
    kind: str = "pipeline"
    name: str = "model"
    calibration: dict | None = None
    isotonic: IsotonicRegressionModel | None = None

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Class-1 probability (and ``prediction`` at the threshold) for raw feature rows."""
        p = F.col(out)
        return self.score_scaled(self.scaler.transform(df), out).withColumn(
            "prediction", F.when(p.isNotNull(), (p >= self.threshold).cast("int")))

    def decision(self, scaled: DataFrame, out: str) -> DataFrame:
        """Add the model's margin in log-odds if it has one, else its class-1 probability, before any calibration."""
        if self.kind in ("linear", "gradient"):
            return self.model.transform(scaled, f"_p_{out}", margin_col=out).drop(f"_p_{out}")
        stage = self.model.stages[-1] if self.kind == "pipeline" else None
        if isinstance(stage, (LogisticRegressionModel, GBTClassificationModel)):
            # Boosting in MLlib keeps half the log-odds.
            factor = 2.0 if isinstance(stage, GBTClassificationModel) else 1.0
            return self.model.transform(scaled).select(
                *scaled.columns, (vector_to_array("rawPrediction")[1] * factor).alias(out))
        return replace(self, calibration=None, isotonic=None).score_scaled(scaled, out)

    def score_scaled(self, scaled: DataFrame, out: str = "probability") -> DataFrame:
        """Add the class-1 probability to rows that the bundle's scaler has already transformed."""
        return self._calibrated(self._uncalibrated(scaled, out), out)

    def _uncalibrated(self, scaled: DataFrame, out: str) -> DataFrame:
        """Add what the calibration maps to a probability."""
        if self.calibration and self.calibration.get("on") == "margin":
            return self.decision(scaled, out)
        if self.kind in OWN_MODELS:
            return self.model.transform(scaled, out)
        if self.kind != "ensemble":
            return class1_probability(self.model, scaled, out)
        columns = [f"{out}_{i}" for i in range(len(self.model))]
        # Trees are scored in Python, and one pass serves all members that are added together.
        trees = {column: member.model.probability() for column, member in zip(columns, self.model)
                 if isinstance(member.model, (BoostedTrees, Forest)) and not (member.calibration or {}).get("on")}
        scored = scaled.withColumns(trees) if trees else scaled
        for column, member in zip(columns, self.model):
            if column not in trees:
                scored = member._uncalibrated(scored, column)
        for column, member in zip(columns, self.model):
            scored = member._calibrated(scored, column)
        return scored.withColumn(out, sum(F.col(c) for c in columns) / len(columns)).drop(*columns)

    def _calibrated(self, scored: DataFrame, out: str) -> DataFrame:
        if self.calibration:
            a, b = self.calibration["a"], self.calibration["b"]
            scored = scored.withColumn(out, 1.0 / (1.0 + F.exp(-(F.lit(a) * F.col(out) + F.lit(b)))))
        if self.isotonic and not (self.calibration and self.calibration.get("on") == "margin"):
            mapped = self.isotonic.copy().setFeaturesCol(out).setPredictionCol("_mapped").transform(scored)
            scored = mapped.withColumn(out, clip(F.col("_mapped"))).drop("_mapped")
        return scored

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"threshold": self.threshold, "kind": self.kind, "name": self.name,
                "features": self.scaler.features, "calibration": self.calibration,
                "scaler": self.scaler.to_json(), "saved_at": time.time(),
                "isotonic": self.isotonic is not None}
        if self.isotonic:
            self.isotonic.write().overwrite().save(f"{path}/isotonic")
        if self.kind in OWN_MODELS:
            meta["model"] = self.model.to_json()
        elif self.kind == "ensemble":
            meta["members"] = len(self.model)
            for i, member in enumerate(self.model):
                member.save(spark, f"{path}/members/{i}")
        else:
            self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        text = spark.read.text(f"{path}/meta").collect()[0][0]
        meta = json.loads(text)
        scaler = FeatureScaler.from_json(meta["scaler"])
        if meta["kind"] in OWN_MODELS:
            model = OWN_MODELS[meta["kind"]].from_json(meta["model"])
        elif meta["kind"] == "ensemble":
            model = [cls.load(spark, f"{path}/members/{i}") for i in range(meta["members"])]
        else:
            model = PipelineModel.load(f"{path}/model")
        isotonic = IsotonicRegressionModel.load(f"{path}/isotonic") if meta.get("isotonic") else None
        return cls(model, scaler, meta["threshold"], meta["kind"], meta["name"],
                   meta.get("calibration"), isotonic)


# Variants a serving process looks for in a bundle folder, most preferred first.
SERVING_PREFERENCE = ("calibrated", "model", "ensemble")


def load_serving_model(spark: SparkSession, folder: str) -> ModelBundle:
    """Load the preferred variant present in ``folder``: calibrated, then plain, then ensemble."""
    errors = []
    for variant in SERVING_PREFERENCE:
        try:
            return ModelBundle.load(spark, f"{folder}/{variant}")
        except Exception as exc:  # the variant is absent; try the next one
            errors.append(f"{variant}: {type(exc).__name__}")
    raise FileNotFoundError(f"no model bundle in {folder} ({'; '.join(errors)})")
