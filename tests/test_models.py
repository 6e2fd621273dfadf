"""Models judged on held-out data and against brute-force answers."""

import collections
import datetime as dt
import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.ml import anomaly, cancellation, forecast, segments
from lakelayers.plans import builds
from lakelayers.sources.readers import Sources


def test_cancellation_model_beats_customer_rate(spark, sf001):
    silver = builds.silver_orders_frame(Sources(spark, sf001), RunContext())
    lab = silver.select("order_id", "customer_id", "order_date", F.coalesce(
        F.col("status_code") == "ANNULE", F.lit(False)).cast("double").alias("label"))
    scores = cancellation.cancellation_risk_model(spark, sf001)
    assert scores.count() == silver.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    cut = F.lit(dt.date(2024, 7, 1))
    test = lab.where(F.col("order_date") >= cut)
    train = lab.where(F.col("order_date") < cut)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    ours = ev.evaluate(test.join(scores, "order_id"))
    rate = train.groupBy("customer_id").agg(F.avg("label").alias("score"))
    base = train.agg(F.avg("label")).first()[0]
    ref = ev.evaluate(test.join(rate, "customer_id", "left").fillna(base, ["score"]))
    assert ours >= 0.5 + 0.9 * (ref - 0.5)


def test_forecast_beats_weekday_mean_on_held_out_weeks(spark, sf001):
    """Fit on all but the last four weeks and score those weeks."""
    gold = builds.gold_daily_sales_frame(Sources(spark, sf001), RunContext()).where(
        F.col("order_date").isNotNull()).select("order_date", F.col("revenue").cast("double").alias("revenue"))
    series = gold.toPandas().sort_values("order_date").fillna(0.0)
    cut = series.order_date.max() - dt.timedelta(days=28)
    past, held_out = series[series.order_date <= cut], series[series.order_date > cut]
    out = forecast.forecast(spark.createDataFrame(past), 28).toPandas()
    assert out.forecast_date.min() == past.order_date.max() + dt.timedelta(days=1) and len(out) == 28
    assert (out.revenue_low <= out.revenue_forecast).all() and (out.revenue_forecast <= out.revenue_high).all()
    predicted = dict(zip(out.forecast_date, out.revenue_forecast.astype(float)))
    weekday = past.groupby(past.order_date.map(dt.date.weekday)).revenue.mean()
    ours = [abs(predicted[d] - r) for d, r in zip(held_out.order_date, held_out.revenue) if d in predicted]
    plain = [abs(weekday[d.weekday()] - r) for d, r in zip(held_out.order_date, held_out.revenue) if d in predicted]
    assert len(ours) > 20 and sum(ours) <= 1.05 * sum(plain)


def _lower_median(values):
    # The summary returns an element of the data.
    return sorted(values)[math.ceil(len(values) / 2) - 1]


def test_anomaly_scores_match_brute_force(spark, sf0001):
    scored = anomaly.amount_anomaly_detection(spark, sf0001).toPandas()
    groups = collections.defaultdict(list)
    for r in scored.itertuples():
        if r.order_date is not None:
            groups[r.customer_id, r.order_date.year].append(float(r.amount))
            groups[r.order_date.replace(day=1)].append(float(r.amount))
    stats = {}
    for key, xs in groups.items():
        median = _lower_median(xs)
        stats[key] = len(xs), median, _lower_median([abs(x - median) for x in xs])
    for r in scored.itertuples():
        if r.order_date is None:
            continue
        n, median, mad = stats[r.customer_id, r.order_date.year]
        own = n >= anomaly.MIN_CUSTOMER_ORDERS and mad > 0
        if not own:
            n, median, mad = stats[r.order_date.replace(day=1)]
        assert r.baseline == ("customer_year" if own else "month")
        assert abs(r.baseline_median - median) < 1e-9 and abs(r.baseline_mad - mad) < 1e-9
        z = (float(r.amount) - median) / (1.4826 * mad) if mad > 0 else None
        assert math.isnan(r.robust_z) if z is None else abs(r.robust_z - z) < 1e-9
        assert r.is_anomaly == (z is not None and abs(z) > 3.5)
    orders = builds.silver_orders_frame(Sources(spark, sf0001), RunContext())
    assert len(scored) == orders.where(F.col("amount").isNotNull()).count()


def _cost(points, part):
    return sum(((points[part == k] - points[part == k].mean(axis=0)) ** 2).sum() for k in np.unique(part))


def _random_start(points, random):
    """Cost of one plain k-means run from five random points."""
    centres = points[random.choice(len(points), 5, replace=False)]
    for _ in range(100):
        part = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.stack([points[part == k].mean(axis=0) if (part == k).any() else centres[k] for k in range(5)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return _cost(points, part)


def test_segments_are_as_tight_as_the_best_of_many_starts(spark, sf001):
    mart = builds.gold_customer_monthly_frame(Sources(spark, sf001), RunContext())
    features = segments.customer_features(mart).toPandas()
    found = segments.customer_segments(spark, sf001).toPandas()
    rows = features.merge(found, on="customer_id")
    assert len(rows) == len(features) == len(found)
    points, random = rows[list(segments.FEATURES)].to_numpy(), np.random.default_rng(3)
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert _cost(points, rows.segment.to_numpy()) <= 1.1 * min(_random_start(points, random) for _ in range(20))
    means = rows.groupby("segment").revenue.mean()
    assert list(means.index) == [1, 2, 3, 4, 5] and means.is_monotonic_decreasing


def test_few_distinct_customers_are_segments_of_their_own(spark):
    months = [(k, 10.0 * (k % 3), 1, 0) for k in range(9)]
    mart = spark.createDataFrame(months, "customer_id long, revenue double, order_count long, cancelled_count long")
    found = {r["customer_id"]: r["segment"] for r in segments.segment(segments.customer_features(mart)).collect()}
    assert found == {k: 3 - k % 3 for k in range(9)}
    assert segments.segment(segments.customer_features(mart.limit(0))).count() == 0


def test_features_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(x):
        seen.add(1)
        return float(x % 3)

    features = spark.range(60).select(F.col("id").alias("order_id"), F.lit(dt.date(2024, 1, 1)).alias("order_date"),
                                      F.udf(counted, "double")("id").alias("f_x"))
    labels = spark.range(60).select(F.col("id").alias("order_id"), (F.col("id") % 3 == 0).cast("double").alias("label"))
    scores = {r["order_id"]: r["score"] for r in cancellation.train_and_score(features, labels, dt.date(2024, 7, 1)).collect()}
    assert len(scores) == 60 and scores[0] > 0.5 > scores[1]
    assert seen.value == 60
