"""The older service's answers, and extracts delivered as files."""

import json

import pytest

from riskloom.operators import models
from riskloom.plans import patients
from riskloom.schemas import FEATURES


def bundle(spark, features):
    # A made-up model: disease follows the pressure.
    df = spark.createDataFrame([(int(i > 25), *[float(i if f == "ap_hi" else i % 3) for f in features]) for i in range(50)],
                               ["label", *features])
    scaler = models.FeatureScaler.fit(df, features)
    return models.ModelBundle(models.fit_pipeline(scaler.transform(df), models.logistic(1.0, "l2", 50), features), scaler)


def test_extract_is_read_by_column_names(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text('remark,weight,cardio,id,bp_category,height,age\nx,70.5,1,3," Normal ",170 cm,1e4\n,,0,3,,12d,\ny,-1,1,4,"a,""b""",.5,abc\n')
    found = patients.import_extract(spark, str(path), str(tmp_path / "out"), ["age", "height", "pulse", "weight"])
    assert found.columns == ["id", "label", "age", "height", "weight", "bp_category", "unreadable"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (3, 1, 10000.0, None, 70.5, " Normal ", ["height"]), (3, 0, None, None, None, None, ["height"]),
        (4, 1, None, 0.5, -1.0, 'a,"b"', ["age"])], key=str)
    assert [r.feature for r in spark.read.json(str(tmp_path / "out/absent")).collect()] == ["pulse"]
