"""Independent SQL (DuckDB dialect) for the scorecard and peer benchmarks.

Means are rounded half up with integer arithmetic on exact sums, and
percentiles use ``percent_rank``, independently of the DataFrame code.
"""

from wardline.plans.silver_sql import ALL_CURATED_CTE


def _half_up_mean(expr: str, k: int, s: int) -> str:
    """Mean of DECIMAL(*, k) values, half up to scale s, as an exact decimal."""
    total = f"sum(CAST(round(({expr}) * {10 ** k}) AS HUGEINT))"
    cnt = f"CAST(count({expr}) AS HUGEINT)"
    scaled = (f"(sign({total}) * ((2 * abs({total}) * {10 ** s} + {cnt} * {10 ** k}) "
              f"// (2 * {cnt} * {10 ** k})))")
    return f"CASE WHEN count({expr}) > 0 THEN CAST({scaled} AS DECIMAL(38,{s})) / {10 ** s} END"


def _fit(expr: str, p: int, s: int) -> str:
    if p == 0:
        return f"CAST({expr} AS INTEGER)"
    return f"CASE WHEN abs({expr}) < {10 ** (p - s)} THEN CAST({expr} AS DECIMAL({p},{s})) END"


_SCORE = ("CASE WHEN regexp_matches(score, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
          "THEN TRY_CAST(score AS DECIMAL(38,10)) END")

# (column, measure id, value expression over the unioned rows, value scale, precision, scale)
_MEASURES = [
    ("readmission_rate_overall", "READM_30_HOSP_WIDE", "predicted_readmission_rate", 4, 6, 4),
    ("excess_readmission_ratio_heart_attack", "READM_30_AMI", "excess_readmission_ratio", 4, 6, 4),
    ("excess_readmission_ratio_heart_failure", "READM_30_HF", "excess_readmission_ratio", 4, 6, 4),
    ("hcahps_communication_topbox", "H_COMP_1_A_P", "top_box_percent", 2, 5, 2),
    ("hcahps_cleanliness_topbox", "H_CLEAN_HSP_A_P", "top_box_percent", 2, 5, 2),
    ("hcahps_overall_topbox", "H_OVERALL", "top_box_percent", 2, 5, 2),
    ("ed_wait_time_minutes", "OP_18b", "score_value", 10, 0, 0),
    ("sepsis_care_pct", "SEP_1", "score_value", 10, 5, 2),
]

_MEASURE_AGGS = ",\n    ".join(
    _fit(_half_up_mean(f"CASE WHEN measure_id = '{mid}' THEN {val} END", k, s), p, s) + f" AS {col}"
    for col, mid, val, k, p, s in _MEASURES)

SCORECARD_CTE = ALL_CURATED_CTE + f""",
measure_rows AS (
  SELECT hospital_id, measure_id, predicted_readmission_rate, excess_readmission_ratio,
         NULL::DECIMAL(5,2) AS top_box_percent, NULL::DECIMAL(38,10) AS score_value
  FROM silver_readmission_measure
  UNION ALL
  SELECT hospital_id, hcahps_measure_id, NULL, NULL, top_box_percent, NULL
  FROM silver_patient_experience
  UNION ALL
  SELECT hospital_id, measure_id, NULL, NULL, NULL, {_SCORE} FROM silver_care_measure
),
measure_pivot AS (
  SELECT hospital_id,
    {_MEASURE_AGGS}
  FROM measure_rows GROUP BY hospital_id
),
scorecard AS (
  SELECT h.hospital_id, h.hospital_name, h.state, h.hospital_type, h.overall_rating,
         CAST(year(timezone('UTC', h._ingest_ts)) AS INTEGER) AS year,
         {', '.join('m.' + m[0] for m in _MEASURES)},
         h._batch_id AS _source_batch_id
  FROM silver_hospital h LEFT JOIN measure_pivot m ON h.hospital_id = m.hospital_id
)"""

BENCHMARKS_CTE = SCORECARD_CTE + """,
benchmarks AS (
  SELECT *,
    100 * percent_rank() OVER (PARTITION BY state, hospital_type
                               ORDER BY overall_rating ASC NULLS LAST) AS overall_rating_pctile,
    100 * percent_rank() OVER (PARTITION BY state, hospital_type
                               ORDER BY readmission_rate_overall DESC NULLS LAST)
      AS readmission_rate_pctile,
    100 * percent_rank() OVER (PARTITION BY state, hospital_type
                               ORDER BY hcahps_overall_topbox ASC NULLS LAST)
      AS patient_experience_pctile,
    count(*) OVER (PARTITION BY state, hospital_type) AS peer_group_size
  FROM scorecard
)"""

SCORECARD_SQL = f"WITH {SCORECARD_CTE} SELECT * FROM scorecard"
BENCHMARKS_SQL = f"WITH {BENCHMARKS_CTE} SELECT * FROM benchmarks"
