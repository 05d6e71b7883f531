"""Learned models over trips: route clusters, a delay-class classifier and a ridership forecast.

Features are built with DataFrame aggregates; models are Spark ML estimators, trained and
applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.calendar import strict_date
from transitlake.functions.clock import clock_hour
from transitlake.functions.delay import LONG_DELAY, delay_category
from transitlake.plans.workspace import checkpoint_root

# Loads that a vehicle can carry; others (0, -1, 9999) are counting errors and enter no mean or forecast.
PLAUSIBLE_LOAD = (1, 100)


def route_profiles(trips: DataFrame) -> DataFrame:
    """Per non-null route: mean delay, share of long delays, mean load, share of night trips, trips."""
    h = clock_hour("DepartureTime")
    return (
        trips.where(F.col("Route").isNotNull())
        .groupBy("Route")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.avg("Delay"), F.lit(0.0)).alias("mean_delay"),
            F.avg((delay_category("Delay") == LONG_DELAY).cast("double")).alias("long_delay_share"),
            F.coalesce(F.avg(F.when(F.col("Passengers").between(*PLAUSIBLE_LOAD), F.col("Passengers"))), F.lit(0.0)).alias("mean_passengers"),
            F.coalesce(F.avg(h.between(0, 4).cast("double")), F.lit(0.0)).alias("night_share"),
        )
    )


def route_clusters(trips: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Routes grouped by k-means on their standardised delay and load profile."""
    profiles = route_profiles(trips).withColumn("log_trips", F.log1p("trips"))
    features = ["mean_delay", "long_delay_share", "mean_passengers", "night_share", "log_trips"]
    n = profiles.count()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "Route", F.col("cluster").cast("int").alias("cluster"), "trips", "mean_delay", "long_delay_share",
        "mean_passengers", "night_share",
    )


def classifier_rows(trips: DataFrame) -> DataFrame:
    """Trips with a readable date and departure and a known delay, with label and features."""
    d = strict_date("Date")
    h = clock_hour("DepartureTime")
    return trips.where(d.isNotNull() & h.between(0, 23) & F.col("Delay").isNotNull()).select(
        "source_file", "Route", d.alias("Date"), "TransportType",
        h.cast("double").alias("hour"), F.dayofweek(d).cast("double").alias("weekday"),
        delay_category("Delay").alias("DelayCategory"),
    )


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="DelayCategory", outputCol="_label"),
            StringIndexer(inputCols=["Route", "TransportType"], outputCols=["_route", "_type"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_route", "_type", "hour", "weekday"], outputCols=["_r", "_t", "_h", "_w"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_r", "_t", "_h", "_w"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="trips", regParam=reg, maxIter=50, family="multinomial"),
        ]
    )


def _predict(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = model.transform(rows)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)


def _share_right(counted: DataFrame, predicted: Column) -> float:
    right = F.sum(F.when(predicted == F.col("DelayCategory"), F.col("trips")).otherwise(0.0))
    return counted.agg(right / F.sum("trips")).first()[0] or 0.0


def delay_class_predictions(trips: DataFrame, split: str = "2023-05-01", reg: float = 0.01) -> DataFrame:
    """Train on trips before ``split``, score every trip from ``split`` on.

    The model is kept only if it beats always answering the most frequent class on the last
    training month, held out; otherwise that class is the prediction. Trips with equal features and
    delay class are counted first and weigh as many, so training doesn't grow with the trips.
    """
    checkpoint_root(trips.sparkSession)
    rows = classifier_rows(trips)
    train = rows.where(F.col("Date") < F.lit(split).cast("date"))
    test = rows.where(F.col("Date") >= F.lit(split).cast("date"))
    held_out = F.col("Date") >= F.add_months(F.lit(split).cast("date"), -1)
    counted = train.groupBy("Route", "TransportType", "hour", "weekday", "DelayCategory", held_out.alias("held_out")).agg(
        F.count(F.lit(1)).cast("double").alias("trips")
    ).checkpoint()
    majority = counted.groupBy("DelayCategory").agg(F.sum("trips").alias("n")).orderBy(F.desc("n"), "DelayCategory").first()[0]
    fit_part, check_part = counted.where("not held_out"), counted.where("held_out")
    use_model = False
    if fit_part.limit(1).count() and check_part.limit(1).count():
        trial = _predict(_pipeline(reg).fit(fit_part), check_part)
        use_model = _share_right(trial, F.col("predicted")) > _share_right(check_part, F.lit(majority))
    if use_model:
        scored = _predict(_pipeline(reg).fit(counted), test)
    else:
        scored = test.withColumn("predicted", F.lit(majority))
    return scored.select("source_file", "Route", "Date", "DelayCategory", "predicted")


def ridership_forecast(trips: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Passengers per route for each of the ``horizon`` days after the last service day.

    A day's forecast is the route's mean daily passengers on the same weekday over the last
    ``weeks`` weeks, or over all its days when that weekday has no recent history.
    """
    d = strict_date("Date")
    valid = F.when(F.col("Passengers").between(*PLAUSIBLE_LOAD), F.col("Passengers"))
    daily = (
        trips.where(d.isNotNull() & F.col("Route").isNotNull())
        .groupBy("Route", d.alias("Date"))
        .agg(F.coalesce(F.sum(valid), F.lit(0)).alias("passengers"))
    )
    last = daily.agg(F.max("Date")).scalar()
    recent = daily.where(F.col("Date") > F.date_sub(last, 7 * weeks))
    by_weekday = recent.groupBy("Route", F.dayofweek("Date").alias("day_of_week")).agg(
        F.avg("passengers").alias("_dow_mean"), F.count(F.lit(1)).alias("_n")
    )
    overall = daily.groupBy("Route").agg(F.avg("passengers").alias("_mean"), F.count(F.lit(1)).alias("_all"))
    targets = overall.select(
        "Route", "_mean", "_all",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("Date"),
    ).withColumn("day_of_week", F.dayofweek("Date"))
    joined = targets.join(by_weekday, ["Route", "day_of_week"], "left")
    return joined.select(
        "Route", "Date", "day_of_week",
        F.coalesce("_dow_mean", "_mean").alias("forecast_passengers"),
        F.coalesce("_n", "_all").cast("int").alias("history_days"),
    )
