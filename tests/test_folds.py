"""Models of all folds fitted together: each equals a fit without its fold, in a number of jobs that folds don't raise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluate, models

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(900, 3)), 1)
    y = (rng.random(900) < 1 / (1 + np.exp(-2 * x[:, 0] + x[:, 1] * x[:, 2]))).astype(int)
    return spark.createDataFrame([(i, i % 3, int(c), *map(float, r)) for i, (c, r) in enumerate(zip(y, x))],
                                 "id long, fold int, label int, a double, b double, c double").cache()


def scores(model, rows):
    return np.array([r[0] for r in model.transform(rows, "p").orderBy("id").select("p").collect()])


def test_fold_areas_are_exact(rows):
    coarse = [[F.round(F.abs(F.sin("a")), 2), F.lit(0.5), F.col("id") / 900], [1 / (1 + F.exp("b")), F.lit(1.0), F.lit(0.0)]]
    found = models.fold_aucs(rows, coarse, lambda column, part: part.withColumn("score", column))
    for columns, aucs in zip(coarse, found):
        for fold, (column, auc) in enumerate(zip(columns, aucs)):
            part = rows.where(F.col("fold") == fold).withColumn("score", column)
            assert auc == pytest.approx(evaluate.roc_auc(part, "label", "score").collect()[0]["auc"], abs=1e-12)
