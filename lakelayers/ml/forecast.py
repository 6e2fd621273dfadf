"""Daily revenue forecast for the weeks after the data ends.

A regression on calendar features (trend, weekday, month, December peak)
fitted with Spark ML on the daily mart, with a prediction interval from the
residual spread. The daily series has one row per day, so training is small
whatever the order volume; the mart itself is built in parallel.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import builds
from lakelayers.sources.readers import Sources

Z_95 = 1.96
FORECAST = ("forecast_date date, revenue_forecast decimal(28,2), revenue_low decimal(28,2), "
            "revenue_high decimal(28,2)")


def calendar_features(df: DataFrame, date_col: str, origin) -> DataFrame:
    return df.select(
        "*", F.datediff(F.col(date_col), F.lit(origin)).cast("double").alias("t"),
        (F.dayofweek(date_col) - 1).cast("double").alias("dow"),
        (F.month(date_col) - 1).cast("double").alias("moy"),
        (F.dayofmonth(date_col) >= 15).cast("double").alias("second_half"))


def daily_revenue_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue for each of the ``horizon_days`` days after the last order date."""
    gold = builds.gold_daily_sales_frame(Sources(spark, base_dir), RunContext())
    return forecast(gold.where(F.col("order_date").isNotNull()).select(
        "order_date", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")), horizon_days)


def forecast(daily: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast for the days after the last one of a series (order_date, revenue); none for an empty series."""
    spark = daily.sparkSession
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], FORECAST)
    train = calendar_features(daily, "order_date", bounds["lo"])
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"]),
        VectorAssembler(inputCols=["t", "dow_v", "moy_v", "second_half"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.01)])
    model = pipeline.fit(train)
    resid = model.transform(train).agg(
        F.stddev(F.col("revenue") - F.col("prediction")).alias("sd")).first()["sd"] or 0.0
    future = (spark.range(1, horizon_days + 1)
              .select(F.date_add(F.lit(bounds["hi"]), F.col("id").cast("int"))
                      .alias("forecast_date")))
    scored = model.transform(calendar_features(future, "forecast_date", bounds["lo"]))
    pred = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(
        "forecast_date",
        pred.cast("decimal(28,2)").alias("revenue_forecast"),
        F.greatest(F.col("prediction") - F.lit(Z_95 * resid), F.lit(0.0)).cast("decimal(28,2)")
        .alias("revenue_low"),
        (F.col("prediction") + F.lit(Z_95 * resid)).cast("decimal(28,2)").alias("revenue_high"))
