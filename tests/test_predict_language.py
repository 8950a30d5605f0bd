"""The language model beats guessing on held-out repositories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import lake_folder
from tidewater.plans import analytics


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, lake):
    folder = lake_folder(lake)
    pred = analytics.predict_missing_language(spark, folder)
    rows = analytics.language_training_rows(spark, folder).select("repo_id", "language")
    assert pred.count() == rows.count()
    assert pred.select("repo_id").distinct().count() == pred.count()
    held = pred.join(rows, "repo_id").filter(
        (F.col("repo_id") % 5 == 0) & (F.col("language") != "Unknown")
    )
    n = held.count()
    right = held.filter(F.col("language") == F.col("predicted_language")).count()
    top = held.groupBy("language").count().agg(F.max("count")).first()[0]
    assert right / n >= 0.40
    assert right / n > top / n
    trained = set(rows.filter((F.col("language") != "Unknown") & (F.col("repo_id") % 5 != 0))
                  .select("language").distinct().toPandas()["language"])
    predicted = set(pred.select("predicted_language").distinct().toPandas()["predicted_language"])
    assert predicted <= trained
