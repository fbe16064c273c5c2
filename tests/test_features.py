"""Feature sets, joins, sparse-row dropping and splits on small tables built here."""

import datetime
import math
import re

from pyspark.sql import functions as F

from panelcast.functions.columns import MEASUREMENTS, TARGET, lag_name, rolling_mean_name, rolling_std_name
from panelcast.operators import features as feat
from panelcast.operators.imputation import drop_sparse_rows
from panelcast.operators.joins import JOINED_COLUMNS, outer_join_labels

START = datetime.date(2001, 1, 1)


def weekly(spark, city, values, start_week=0, with_target=True):
    rows = []
    for i, v in enumerate(values):
        d = START + datetime.timedelta(days=7 * (start_week + i))
        rec = [city, 2001, d.isocalendar()[1], d] + [None if v is None else float(v)] * len(MEASUREMENTS)
        if with_target:
            rec.append(None if v is None else int(v))
        rows.append(tuple(rec))
    schema = "city string, year int, weekofyear int, week_start_date date, " + ", ".join(f"{m} double" for m in MEASUREMENTS)
    if with_target:
        schema += f", {TARGET} bigint"
    return spark.createDataFrame(rows, schema)


def col(df, name):
    return [r[name] for r in df.orderBy("week_start_date").collect()]


def test_lagged_feature_set_order_of_steps(spark):
    out = feat.lagged_feature_set(weekly(spark, "a", range(1, 9)))
    m = "station_precip_mm"
    assert col(out, m) == [5, 6, 7, 8]
    assert col(out, lag_name(m, 1)) == [4, 5, 6, 7]
    assert col(out, lag_name(m, 4)) == [1, 2, 3, 4]
    assert col(out, rolling_mean_name(m)) == [6.5, 6.5, 6, 7]
    assert col(out, rolling_std_name(m)) == [1, 1, 1, 1]


def test_scoring_features_reach_into_history(spark):
    train = weekly(spark, "a", range(0, 5))
    scoring = weekly(spark, "a", range(5, 9), start_week=5, with_target=False)
    history = feat.history_for_scoring(train)
    out = feat.scoring_lagged_features(feat.prepend_history(history, scoring))
    m = "ndvi_nw"
    assert col(out, m) == [5, 6, 7, 8]
    assert col(out, lag_name(m, 1)) == [4, 5, 6, 7]
    assert col(out, lag_name(m, 4)) == [1, 2, 3, 4]
    assert col(out, rolling_mean_name(m)) == [6.5, 6.5, 6, 7]


def test_prepend_history_skips_cities_without_history(spark):
    train = weekly(spark, "a", range(0, 6))
    scoring = weekly(spark, "a", [6, None, 8], start_week=6, with_target=False).unionByName(
        weekly(spark, "z", [1, 2], with_target=False)
    )
    out = feat.prepend_history(feat.history_for_scoring(train), scoring)
    assert out.where("city = 'z'").count() == 0
    assert out.where("is_history").count() == 4
    assert col(out.where("not is_history"), "ndvi_nw") == [6, 6, 8]


def test_seasonal_moving_average_fill(spark):
    out = feat.seasonal_feature_set(weekly(spark, "a", [1, 2, 3, 4, 5, 6, None, 8], with_target=False))
    got = col(out, "station_avg_temp_c_mv_avg")
    assert all(math.isclose(a, b) for a, b in zip(got, [3.75, 3.75, 3.75, 3.75, 3, 4, 4, 4]))
    assert col(out, "station_avg_temp_c")[6] == 6  # forward filled before any mean fill
    flags = out.select(sum(F.col(q) for q in ["quarter_1", "quarter_2", "quarter_3", "quarter_4"]).alias("s"))
    assert {r["s"] for r in flags.collect()} == {1}


def test_drop_sparse_rows_threshold(spark):
    def row(missing):
        vals = [1.0] * len(MEASUREMENTS)
        for i in range(missing):
            vals[i] = None
        return ("a", 2001, 1 + missing, START, *vals, 3)

    schema = "city string, year int, weekofyear int, week_start_date date, " + ", ".join(
        f"{m} double" for m in MEASUREMENTS
    ) + f", {TARGET} bigint"
    df = spark.createDataFrame([row(6), row(5), row(0)], schema)
    kept = drop_sparse_rows(df, JOINED_COLUMNS, 20)
    assert sorted(r["weekofyear"] for r in kept.collect()) == [1, 6]


def test_outer_join_keeps_both_sides(spark):
    f = weekly(spark, "a", [1, 2], with_target=False)
    labels = spark.createDataFrame(
        [("a", 2001, 2, 20), ("a", 2001, 3, 30)], f"city string, year int, weekofyear int, {TARGET} bigint"
    )
    out = {r["weekofyear"]: r for r in outer_join_labels(f, labels).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1][TARGET] is None and out[3]["ndvi_ne"] is None and out[2][TARGET] == 20


def test_sparse_indicators_have_one_place_for_each_city(spark):
    from panelcast.operators import features as feat

    train = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "city string")
    new = spark.createDataFrame([("c", 1), ("a", 2), ("zz", 3), (None, 4), ("b", 5)], "city string, n int")
    encoded = feat.sparse_one_hot(new, feat.category_dictionary(train))
    assert {r["n"]: r["indicators"].toArray().tolist() for r in encoded.collect()} == {
        1: [0, 0, 1], 2: [1, 0, 0], 3: [0, 0, 0], 4: [0, 0, 0], 5: [0, 1, 0]
    }


def test_one_hot_looks_each_value_up_once(spark, capsys):
    rows = [(1, "b"), (2, "it's"), (3, None), (4, "new"), (5, "a`c"), (6, "b")]
    table = spark.createDataFrame(rows, "n int, city string")
    encoded = feat.one_hot(table, ["a`c", "b", "it's", "x.y"])
    assert encoded.columns == ["n", "city", "a`c", "b", "it's", "x.y"]
    assert sorted(map(tuple, encoded.collect())) == [
        (1, "b", 0, 1, 0, 0), (2, "it's", 0, 0, 1, 0), (3, None, 0, 0, 0, 0), (4, "new", 0, 0, 0, 0), (5, "a`c", 1, 0, 0, 0), (6, "b", 0, 1, 0, 0)
    ]
    encoded.explain()
    # With thousands of columns, comparing the text anew for each of them takes most of the time.
    assert not re.search(r"city#\d+ <=> ", capsys.readouterr().out)
