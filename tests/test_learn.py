import os

from pyspark.sql import functions as F

from transitlake.plans import reports


def test_classifier_beats_or_ties_the_majority_label(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    scored = reports.delay_class_classifier(spark, base).cache()
    assert scored.count() > 0
    assert {r[0] for r in scored.select("predicted").distinct().collect()} <= {
        "Pas de Retard", "Retard Court", "Retard Moyen", "Long Retard"
    }
    from transitlake.operators.deliveries import current_rows
    from transitlake.operators.learn import classifier_rows
    from transitlake.sources.tables import load_trip_tables

    rows = classifier_rows(current_rows(load_trip_tables(spark, base)))
    train = rows.where(F.col("Date") < "2023-05-01")
    majority = train.groupBy("DelayCategory").count().orderBy(F.desc("count")).first()[0]
    acc = scored.agg(F.avg((F.col("predicted") == F.col("DelayCategory")).cast("double"))).first()[0]
    base_acc = scored.agg(F.avg((F.col("DelayCategory") == majority).cast("double"))).first()[0]
    assert acc >= base_acc
    assert scored.count() == rows.where(F.col("Date") >= "2023-05-01").count()


def test_clusters_and_forecast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    clusters = reports.route_profile_clusters(spark, base)
    assert clusters.select("Route").distinct().count() == clusters.count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    forecast = reports.daily_ridership_forecast(spark, base)
    per_route = forecast.groupBy("Route").count().collect()
    assert per_route and all(r[1] == 7 for r in per_route)
    assert forecast.where(F.col("forecast_passengers") < 0).count() == 0


def test_classifier_is_fitted_to_counted_trips(spark, monkeypatch):
    from transitlake.operators import learn

    fitted, pipeline = [], learn._pipeline

    class Counting:
        def __init__(self, reg):
            self.inner = pipeline(reg)

        def fit(self, rows):
            fitted.append((rows.count(), rows.agg(F.sum("trips")).first()[0]))
            return self.inner.fit(rows)

    monkeypatch.setattr(learn, "_pipeline", Counting)
    trips = [("f", f"2023-0{m}-0{d}", "Bus", r, "08:00", delay) for m in (3, 4, 5) for d in (1, 2) for r, delay in (("r1", 0), ("r2", 30)) for _ in range(20)]
    df = spark.createDataFrame(trips, "source_file string, Date string, TransportType string, Route string, DepartureTime string, Delay int")
    scored = learn.delay_class_predictions(df).collect()
    assert len(scored) == 80 and all(r.predicted == r.DelayCategory for r in scored)
    assert fitted == [(4, 80.0), (8, 160.0)]
