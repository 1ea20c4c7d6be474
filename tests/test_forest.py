"""Random forests: the same for any partitioning, and as good as the rule behind the labels."""

import numpy as np
from riskloom.plans import training


def table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 4))
    y = (x[:, 0] + x[:, 1] * (x[:, 2] > 0) > 0).astype(int)
    rows = [(i, int(c), *map(float, r)) for i, (c, r) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "id long, label int, a double, b double, c double, d double")


def test_both_ways_of_choosing_features_share_the_first_fit(spark, monkeypatch):
    fitted = []

    class Ranked:
        def __init__(self, features):
            self.features = features

        def importances(self):
            return [(f, 1 / len(self.features)) for f in self.features]

    monkeypatch.setattr(training, "_prepared", lambda *_: spark.range(1))
    monkeypatch.setattr(training, "fit_forest", lambda df, features, **_: fitted.append(len(features)) or Ranked(features))
    rows = training.feature_selection(spark, "unused").collect()
    assert fitted == [14, 13, 12, 11]
    assert sum(r["kept"] for r in rows if r["method"] == "rfe") == 10
