"""Classifier quality on held-out June trips, and the forecast against a direct count."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripyard.plans import classifier, forecast
from tripyard.plans.star import TripBuild


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return TripBuild.from_folder(spark, f"{data_dir}/sf0.01")


def test_classifier_ranks_and_calibrates(build, scratch):
    trips = build.enriched
    scores = classifier.rider_type_classifier(trips, model_path=f"{scratch}/model")
    truth = trips.select("ride_id", (F.col("member_casual") == "member").cast("double").alias("label"))
    joined = scores.join(truth, "ride_id")
    june = trips.where("started_at >= timestamp_ntz'2024-06-01 00:00:00' AND member_casual IN ('member', 'casual')")
    assert joined.count() == june.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_member", labelCol="label").evaluate(joined)
    assert auc >= 0.60
    share = (trips.where("started_at < timestamp_ntz'2024-06-01 00:00:00' AND member_casual IN ('member', 'casual')")
             .agg(F.avg((F.col("member_casual") == "member").cast("double"))).first()[0])
    assert abs(joined.agg(F.avg("p_member")).first()[0] - share) <= 0.05
    assert joined.where("p_member < 0 OR p_member > 1").count() == 0


def test_classifier_computes_its_trips_once(spark):
    """Made-up trips: members ride in the morning; every computed row is counted."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    trips = spark.range(400, numPartitions=1).selectExpr(
        "cast(id as string) ride_id", "timestamp_ntz'2024-05-20 00:00:00' + make_dt_interval(cast(id % 20 as int)) started_at",
        "if(id % 3 = 0, 'casual', 'member') member_casual", "if(id % 3 = 0, 17, 8) start_hour", "1 weekday_num",
        "'classic_bike' rideable_type", "cast(id % 5 as string) start_station_id", "'7' end_station_id", "10.0D trip_duration_min")
    scores = classifier.rider_type_classifier(trips.mapInArrow(count, trips.schema))
    assert scores.where("p_member BETWEEN 0 AND 1").count() == trips.where("started_at >= timestamp_ntz'2024-06-01 00:00:00'").count()
    assert computed.value == 400


def test_forecast_is_the_mean_of_each_weekly_slot(build):
    fc = forecast.station_demand_forecast(build.fact)
    stations = build.fact.where("start_station_id != '-1'").select("start_station_id").distinct().count()
    assert fc.count() == stations * forecast.HORIZON_HOURS
    counts, weeks = forecast.departure_profile(build.fact)
    w = weeks.first().weeks
    row = counts.orderBy(F.desc("departures"), "start_station_id", "slot").first()
    hit = (fc.withColumn("slot", (F.weekday("hour_start") * 24 + F.hour("hour_start")))
           .where((F.col("start_station_id") == row.start_station_id) & (F.col("slot") == row.slot)).first())
    assert hit.expected_departures == pytest.approx(row.departures / w)


def test_forecast_backtest_matches_a_direct_computation(build):
    out = forecast.forecast_backtest(build.fact, holdout_days=7).first()
    trips = [r for r in build.fact.where("start_station_id != '-1' AND started_at IS NOT NULL")
             .select("start_station_id", "started_at").collect()]
    import datetime as dt
    from collections import Counter
    last = max(t.started_at.date() for t in trips)
    cut = last - dt.timedelta(days=6)
    train = [t for t in trips if t.started_at.date() < cut]
    test = [t for t in trips if t.started_at.date() >= cut]
    first = min(t.started_at.date() for t in train)
    weeks = max(1.0, ((max(t.started_at.date() for t in train) - first).days + 1) / 7.0)
    slots = Counter((t.start_station_id, t.started_at.weekday() * 24 + t.started_at.hour) for t in train)
    actual = Counter((t.start_station_id, t.started_at.replace(minute=0, second=0, microsecond=0)) for t in test)
    stations = {s for s, _ in slots}
    start = dt.datetime.combine(cut, dt.time())
    errors = []
    for s in stations:
        for h in range(7 * 24):
            ts = start + dt.timedelta(hours=h)
            errors.append(abs(slots[(s, ts.weekday() * 24 + ts.hour)] / weeks - actual[(s, ts)]))
    assert out.station_hours == len(errors)
    assert out.mae == pytest.approx(sum(errors) / len(errors))
