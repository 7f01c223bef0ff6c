"""Readmission risk: predict whether hospital-wide readmissions exceed expectation.

Label per curated hospital: the excess readmission ratio of
READM_30_HOSP_WIDE at its latest reporting period with a ratio, above 1.
Features come from every curated table except readmissions: rating,
emergency services, type and ownership, survey top-box scores, numeric
care scores and the latest bed count. Hospitals whose id ends in 0-4 are
held out; their labels never reach training. The fitted pipeline is
stored with the data version it was trained on.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import plain_number
from wardline.operators.dedup import latest_per_key
from wardline.plans import gold as G
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.session import fresh_dir

LABEL_MEASURE = "READM_30_HOSP_WIDE"
HOLDOUT_DIGITS = ("0", "1", "2", "3", "4")
CATEGORICAL = ("hospital_type", "hospital_ownership")


def labels(readm: DataFrame) -> DataFrame:
    """Per hospital: excess ratio > 1 at the latest period that has a ratio."""
    rows = readm.where((F.col("measure_id") == LABEL_MEASURE)
                       & F.col("excess_readmission_ratio").isNotNull()) \
        .select("hospital_id", "start_date", "excess_readmission_ratio")
    latest = latest_per_key(rows, ["hospital_id"], ["start_date"])
    return latest.select("hospital_id", (F.col("excess_readmission_ratio") > 1).alias("label"))


def _pivot(df: DataFrame, key: str, value: str, prefix: str) -> tuple[DataFrame, list[str]]:
    """Wide features: one column per measure id (the small id list is read first)."""
    ids = sorted(r[0] for r in df.select(key).distinct().collect() if r[0] is not None)
    wide = df.groupBy("hospital_id").pivot(key, ids).agg(F.avg(value))
    names = {i: f"{prefix}_{''.join(ch if ch.isalnum() else '_' for ch in i)}" for i in ids}
    return wide.select("hospital_id", *[F.col(f"`{i}`").alias(n) for i, n in names.items()]), \
        list(names.values())


def features(hospitals: DataFrame, experience: DataFrame, care: DataFrame, bands: DataFrame
             ) -> tuple[DataFrame, list[str]]:
    """One feature row per curated hospital, and the numeric feature names."""
    exp_wide, exp_cols = _pivot(experience.select("hospital_id", "hcahps_measure_id",
                                                  F.col("top_box_percent").cast("double")
                                                  .alias("v")), "hcahps_measure_id", "v", "exp")
    care_wide, care_cols = _pivot(care.select("hospital_id", "measure_id",
                                              plain_number(F.col("score")).alias("v")),
                                  "measure_id", "v", "care")
    base = hospitals.select(
        "hospital_id", *CATEGORICAL,
        F.col("overall_rating").cast("double").alias("rating"),
        F.col("overall_rating").isNull().cast("double").alias("rating_missing"),
        F.coalesce(F.col("has_emergency_services").cast("double"), F.lit(0.5)).alias("emergency"))
    out = (base.join(exp_wide, "hospital_id", "left")
           .join(care_wide, "hospital_id", "left")
           .join(bands.select("hospital_id", F.col("bed_count").cast("double").alias("beds")),
                 "hospital_id", "left"))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    return out, ["rating", "rating_missing", "emergency", "beds", *exp_cols, *care_cols]


def pipeline(numeric: list[str]) -> Pipeline:
    imputed = [f"{c}_filled" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL],
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                      outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}_vec" for c in CATEGORICAL]],
                        outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages)


def is_holdout(hospital_id) -> F.Column:
    return F.substring(hospital_id, -1, 1).isin(*HOLDOUT_DIGITS)


def train_and_score(hospitals: DataFrame, readm: DataFrame, experience: DataFrame,
                    care: DataFrame, bands: DataFrame, model_dir: str | None = None,
                    data_version: dict[str, str] | None = None) -> DataFrame:
    """Fit on labelled non-holdout hospitals; score every curated hospital."""
    feats, numeric = features(hospitals, experience, care, bands)
    labelled = feats.join(labels(readm), "hospital_id", "left")
    train = labelled.where(F.col("label").isNotNull() & ~is_holdout(F.col("hospital_id"))) \
        .withColumn("y", F.col("label").cast("double"))
    # Features with no value in the training rows (such as word-only scores) carry no signal.
    present = train.agg(*[F.count(c).alias(c) for c in numeric]).first()
    numeric = [c for c in numeric if present[c]]
    model = pipeline(numeric).fit(train)
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        meta = {"label_measure": LABEL_MEASURE, "features": numeric,
                "holdout_last_digits": list(HOLDOUT_DIGITS), "training_data_version": data_version}
        hospitals.sparkSession.createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{model_dir}/training_metadata")
    scored = model.transform(labelled)
    return scored.select("hospital_id", vector_to_array("probability")[1].alias("risk"), "label")


def load(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/pipeline")


def data_version(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Per table that the model reads, the moment of its newest row and the number of its rows."""
    versions = {}
    for name in (R.HOSPITAL, R.READMISSIONS, R.PATIENT_SURVEY, R.TIMELY_CARE, R.BED_COUNTS):
        df = R.read_table(spark, source_dir, name)
        moment = F.max("_ingest_ts" if "_ingest_ts" in df.columns else "reported_at")
        newest, rows = df.agg(moment.cast("string"), F.count(F.lit(1))).first()
        versions[name] = f"{newest}, {rows} rows"
    return versions


def readmission_risk_model(spark: SparkSession, source_dir: str, warehouse: str | None = None
                           ) -> DataFrame:
    """Train the readmission risk model, store it, and score every curated hospital."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    cur = S.Curated(spark, source_dir).materialized()
    bands = G.latest_bed_counts(R.read_table(spark, source_dir, R.BED_COUNTS), cur.hospitals)
    return train_and_score(cur.hospitals, cur.readmissions(), cur.patient_experience(), cur.care(),
                           bands, f"{warehouse}/readmission_risk_model",
                           data_version(spark, source_dir))
