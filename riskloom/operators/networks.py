"""Train softmax networks epoch by epoch and keep each one as it was at its best."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Steps of the optimiser in one epoch.
STEPS = 10
HISTORY = "fold int, epoch int, n bigint, train_accuracy double, accuracy double, log_loss double"


@dataclass
class Trained:
    """A fold's network at its best epoch, and the figures of all epochs."""

    fold: int
    model: MultilayerPerceptronClassificationModel
    history: list[tuple]

    @property
    def best(self) -> tuple:
        """The most accurate epoch, the earliest on ties."""
        return max(self.history, key=lambda row: (row[4], -row[1]))


def _figures(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> dict[bool, tuple]:
    """Rows, accuracy and mean log-loss of the training rows (false) and the checking ones (true)."""
    own = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    found = model.transform(rows).groupBy("checking").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(own, F.lit(1e-15)))).alias("log_loss")).collect()
    return {r["checking"]: (r["n"], r["accuracy"], r["log_loss"]) for r in found}


def train_in_epochs(rows: DataFrame, fold: int, layers: list[int], epochs: int, seed: int, steps: int = STEPS) -> Trained:
    """Train on the rows that are not ``checking``; each epoch goes on from the last one's weights.

    ``rows`` has ``features`` (a vector), ``label`` (a class number) and ``checking``.
    """
    weights, kept, history = None, None, []
    network = MultilayerPerceptronClassifier(layers=layers, seed=seed, maxIter=steps)
    data = rows.withColumn("label", F.col("label").cast("double"))
    for epoch in range(1, epochs + 1):
        if weights is not None:
            network.setInitialWeights(weights)
        model = network.fit(data.where(~F.col("checking")))
        weights = model.weights
        figures = _figures(model, data)
        n, accuracy, loss = figures.get(True, (0, 0.0, 0.0))
        history.append((fold, epoch, n, figures[False][1], accuracy, loss))
        if kept is None or accuracy > max(row[4] for row in history[:-1]):
            kept = model
    return Trained(fold, kept, history)


def train_folds(folded: DataFrame, check: dict[int, int], layers: list[int], epochs: int, seed: int,
                steps: int = STEPS, left_out: dict[int, int] | None = None, parallelism: int = 3) -> list[Trained]:
    """One network for each fold in ``check``, checked on the fold that it names there.

    ``left_out`` names a further fold that the network must not see at all.
    """
    def one(fold: int) -> Trained:
        seen = folded if left_out is None else folded.where(F.col("fold") != left_out[fold])
        return train_in_epochs(seen.withColumn("checking", F.col("fold") == check[fold]), fold, layers, epochs, seed, steps)

    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(one, check))


def mark_peaks(history: DataFrame) -> DataFrame:
    """``best`` marks each fold's most accurate epoch, ``chosen`` the most accurate of those; the first wins ties."""
    of_fold = Window.partitionBy("fold").orderBy(F.col("accuracy").desc(), "epoch")
    marked = history.withColumn("best", F.row_number().over(of_fold) == 1)
    # One row per fold: a bounded window.
    of_all = Window.partitionBy("best").orderBy(F.col("accuracy").desc(), "fold")
    return marked.withColumn("chosen", F.col("best") & (F.row_number().over(of_all) == 1))
