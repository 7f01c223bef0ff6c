"""Risk model held-out quality and label isolation; profile search behaviour."""

import math

from pyspark.sql import functions as F

from wardline.functions.metrics import roc_auc
from wardline.plans import gold as G
from wardline.plans import risk_model as M
from wardline.plans import silver as S
from wardline.sources import raw as R


def _inputs(spark, src):
    cur = S.Curated(spark, src)
    bands = G.latest_bed_counts(R.read_table(spark, src, R.BED_COUNTS), cur.hospitals)
    return cur.hospitals, cur.readmissions(), cur.patient_experience(), cur.care(), bands


def test_model_scores_every_hospital_and_ranks_holdout(spark, sf01, workdir):
    out = M.readmission_risk_model(spark, sf01, workdir).cache()
    hospitals = S.Curated(spark, sf01).hospitals
    assert out.count() == hospitals.count()
    assert out.where(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = roc_auc(out.where(M.is_holdout(F.col("hospital_id"))), "risk", "label")
    assert auc >= 0.65
    assert M.load(f"{workdir}/readmission_risk_model") is not None


def test_holdout_labels_never_reach_training(spark, sf01):
    h, readm, exp, care, bands = _inputs(spark, sf01)
    first = {r["hospital_id"]: r["risk"] for r in M.train_and_score(h, readm, exp, care, bands).collect()}
    # Flip every held-out hospital's label source; training rows are untouched.
    flipped = readm.withColumn(
        "excess_readmission_ratio",
        F.when(M.is_holdout(F.col("hospital_id")),
               (F.lit(2) - F.col("excess_readmission_ratio")).cast("decimal(5,4)"))
        .otherwise(F.col("excess_readmission_ratio")))
    second = {r["hospital_id"]: r["risk"] for r in M.train_and_score(h, flipped, exp, care, bands).collect()}
    assert first.keys() == second.keys()
    assert all(math.isclose(first[k], second[k], abs_tol=1e-9) for k in first)


def test_roc_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, False), (0.5, True), (0.5, False), (0.9, True)],
                               "s double, y boolean")
    assert math.isclose(roc_auc(df, "s", "y"), (1 + 1 + 0.5 + 1) / 4)
