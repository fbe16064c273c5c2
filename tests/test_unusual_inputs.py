"""Jobs on inputs that are valid but rare: numeric city codes, equal predictors, feeds that begin with invalid rows."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.plans import forests
from panelcast.plans.forests import LAGGED_PREDICTORS


def test_gaps_of_a_new_week_take_training_means(spark):
    names = LAGGED_PREDICTORS
    schema = "city string, " + ", ".join(f"{c} double" for c in names)
    train = spark.createDataFrame([("a", *[298.0] * len(names)), ("a", *[300.0] * len(names)), ("b", *[200.0] * len(names))], schema)
    new = spark.createDataFrame([("a", None, *[1.0] * (len(names) - 1)), ("new", *[None] * len(names))], schema)
    filled = {r["city"]: r for r in forests.fill_from_means(new, forests.training_means(train)).collect()}
    assert filled["a"][names[0]] == 299.0 and filled["a"][names[1]] == 1.0
    assert filled["new"][names[0]] == pytest.approx(266.0)
