"""Attributions against a background, compared with an enumeration of all feature sets."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import background_shap
from riskloom.plans import training
from riskloom.schemas import FEATURES

TREES = [[
    {"leaf": False, "feature": 0, "threshold": 0.0, "left": 1, "right": 2, "cover": 1},
    {"leaf": False, "feature": 1, "threshold": 0.5, "left": 3, "right": 4, "cover": 1},
    {"leaf": False, "feature": 0, "threshold": 1.0, "left": 5, "right": 6, "cover": 1},
    {"leaf": True, "value": 1.0, "cover": 1}, {"leaf": True, "value": -2.0, "cover": 1},
    {"leaf": True, "value": 3.0, "cover": 1},
    {"leaf": False, "feature": 2, "threshold": 0.2, "left": 7, "right": 8, "cover": 1},
    {"leaf": True, "value": 0.5, "cover": 1}, {"leaf": True, "value": 4.0, "cover": 1},
], [{"leaf": True, "value": 0.25, "cover": 1}]]
WEIGHTS = [0.5, 2.0]


def output(x):
    total = 0.0
    for nodes, weight in zip(TREES, WEIGHTS):
        at = nodes[0]
        while not at["leaf"]:
            at = nodes[at["left"] if x[at["feature"]] <= at["threshold"] else at["right"]]
        total += weight * at["value"]
    return total


def test_equals_enumeration(spark):
    names = ["a", "b", "c", "unused"]
    rng = np.random.default_rng(4)
    rows, others = rng.uniform(-1, 2, (12, 4)), rng.uniform(-1, 2, (25, 4))
    rows[0, 0], others[0, 2] = np.nan, np.nan
    frames = [spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], ["id", *names]) for x in (rows, others)]
    found = background_shap.shap_background(frames[0], "id", names, TREES, WEIGHTS, frames[1].repartition(3)).collect()
    assert len(found) == len(rows) * 4

    def worth(x, chosen):
        return np.mean([output([x[j] if j in chosen else other[j] for j in range(4)]) for other in others])

    for r in found:
        x, i = rows[r.id], names.index(r.feature)
        exact = sum(math.factorial(k) * math.factorial(3 - k) / math.factorial(4) * (worth(x, {*some, i}) - worth(x, some))
                    for k in range(4) for some in itertools.combinations([j for j in range(4) if j != i], k))
        assert math.isclose(r.attribution, exact, abs_tol=1e-12)
        assert math.isclose(r.base_value, worth(x, ())) and math.isclose(r.margin, output(x))


def test_forest_attributions_add_up(spark, small, tmp_path):
    out = str(tmp_path / "forest")
    found = training.explain_forest(spark, small, n_trees=5, max_depth=4, output=out)
    sums = found.groupBy("id", "probability", "base_value").agg(F.sum("attribution").alias("s"), F.count("*").alias("n"))
    assert sums.where("abs(s + base_value - probability) > 1e-9 OR n % 14 > 0").isEmpty()
    ranking = spark.read.parquet(out + "/ranking")
    assert {r.feature for r in ranking.collect()} == set(FEATURES)
    # The saved forest gives the same probabilities.
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.functions import vector_to_array

    from riskloom.operators.models import assembler
    forest = RandomForestClassificationModel.load(out + "/forest")
    test = training.prepare_training_data(spark, small, write=False).where("split = 'test'")
    scored = forest.transform(assembler().transform(test)).select("id", vector_to_array("probability")[1].alias("p"))
    assert scored.join(found, "id").where("abs(p - probability) > 1e-9").isEmpty()
