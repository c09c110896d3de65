"""Tell member from casual trips: logistic regression in Spark ML.

Features are the start hour and weekday, the valid duration (with a flag when
it is missing), the bike type, the start and end stations and whether the trip
returns to its start. Categorical features are indexed and one-hot encoded,
unseen values fall into their own bucket, and the fitted pipeline is saved so
later trips can be scored with the same model. The columns it needs are written
once, since training reads them many times. Training, encoding and scoring
all run in the JVM on distributed data.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tripyard.operators.lookup import scratch_folder

LABELS = ("member", "casual")
_COLUMNS = ["ride_id", "started_at", "member_casual", "start_hour", "weekday_num", "rideable_type",
            "start_station_id", "end_station_id", "trip_duration_min"]
_CATEGORICAL = ["start_hour_s", "weekday_s", "rideable_type_s", "start_station_id", "end_station_id"]


def _features(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("member_casual").isin(*LABELS))
            .select("ride_id", "started_at",
                    (F.col("member_casual") == "member").cast("double").alias("label"),
                    F.col("start_hour").cast("string").alias("start_hour_s"),
                    F.col("weekday_num").cast("string").alias("weekday_s"),
                    F.coalesce(F.col("rideable_type"), F.lit("unknown")).alias("rideable_type_s"),
                    "start_station_id", "end_station_id",
                    F.col("trip_duration_min").alias("duration"),
                    F.col("trip_duration_min").isNull().cast("double").alias("no_duration"),
                    ((F.col("start_station_id") == F.col("end_station_id"))
                     & (F.col("start_station_id") != "-1")).cast("double").alias("round_trip")))


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=_CATEGORICAL, outputCols=[f"{c}_i" for c in _CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL],
                            outputCols=[f"{c}_v" for c in _CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=["duration"], outputCols=["duration_f"], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL] + ["duration_f", "no_duration", "round_trip"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=25)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, lr])


def train_rider_type_model(trips: DataFrame, before: dt.datetime, model_path: str | None = None) -> PipelineModel:
    """Fit on trips starting before ``before``; save the fitted pipeline to ``model_path`` when given."""
    train = _features(trips).where(F.col("started_at") < F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz"))
    model = _pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_rider_type(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``ride_id, p_member``: the model's probability that each trip was taken by a member."""
    scored = model.transform(_features(trips))
    return scored.select("ride_id", vector_to_array("probability")[1].alias("p_member"))


def rider_type_classifier(trips: DataFrame, model_path: str | None = None,
                          score_from: dt.datetime = dt.datetime(2024, 6, 1),
                          score_until: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Train on trips before ``score_from`` and score those starting in [score_from, score_until)."""
    path = f"{scratch_folder(trips.sparkSession, 'classifier-trips')}/trips"
    trips.select(*_COLUMNS).write.parquet(path)
    trips = trips.sparkSession.read.parquet(path)
    model = train_rider_type_model(trips, score_from, model_path)
    window = (F.col("started_at") >= F.lit(score_from.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        F.col("started_at") < F.lit(score_until.isoformat(sep=" ")).cast("timestamp_ntz"))
    return score_rider_type(model, trips.where(window))
