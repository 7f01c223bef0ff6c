"""Independent SQL (DuckDB dialect) for the quality checks of the curated tables."""

from wardline.plans.silver_sql import ALL_CURATED_CTE, CURATED_HOSPITALS_CTE, _key

AS_OF = "TIMESTAMPTZ '2025-01-31 00:00:00+00'"


def _pct(nulls: str, rows: str) -> str:
    t = f"((2000 * {nulls} + {rows}) // (2 * {rows}))"
    return f"(CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) || '%')"


def _null_rate(table: str, source: str, col: str, limit: str, limit_text: str) -> str:
    return f"""SELECT '{table}' AS "table", 'null_rate({col})' AS "check", 'SOFT' AS severity,
  CASE WHEN count(*) = 0 THEN 'warn'
       WHEN count(*) FILTER (WHERE {col} IS NULL) > count(*) * {limit} THEN 'fail'
       ELSE 'pass' END AS result,
  count(*) FILTER (WHERE {col} IS NULL) AS rows_failed,
  CASE WHEN count(*) = 0 THEN 'empty table'
       WHEN count(*) FILTER (WHERE {col} IS NULL) > count(*) * {limit}
       THEN 'null rate ' || {_pct(f'count(*) FILTER (WHERE {col} IS NULL)', 'count(*)')}
            || ' > threshold {limit_text}'
       ELSE 'null rate ' || {_pct(f'count(*) FILTER (WHERE {col} IS NULL)', 'count(*)')} END
    AS detail
FROM {source}"""


def _range(table: str, source: str, col: str, lo: int, hi: int) -> str:
    bad = f"count(*) FILTER (WHERE {col} < {lo} OR {col} > {hi})"
    return f"""SELECT '{table}' AS "table", 'range({col},{lo}..{hi})' AS "check", 'SOFT' AS severity,
  CASE WHEN {bad} > 0 THEN 'fail' ELSE 'pass' END AS result, {bad} AS rows_failed,
  CASE WHEN {bad} > 0 THEN CAST({bad} AS VARCHAR) || ' rows outside [{lo},{hi}]' ELSE '' END AS detail
FROM {source}"""


def _pk(table: str, source: str, keys: list[str]) -> str:
    label = ",".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT '{table}' AS "table",
  CASE WHEN null_rows > 0 THEN 'pk_not_null({label})' WHEN dups > 0 THEN 'pk_unique({label})'
       ELSE 'pk({label})' END AS "check", 'HARD' AS severity,
  CASE WHEN null_rows > 0 OR dups > 0 THEN 'fail' ELSE 'pass' END AS result,
  CASE WHEN null_rows > 0 THEN null_rows WHEN dups > 0 THEN dups ELSE 0 END AS rows_failed,
  CASE WHEN null_rows > 0 THEN CAST(null_rows AS VARCHAR) || ' null values in PK {label}'
       WHEN dups > 0 THEN CAST(dups AS VARCHAR) || ' duplicate {label} values' ELSE '' END AS detail
FROM (
  SELECT (SELECT count(*) FROM {source} WHERE {any_null}) AS null_rows,
         (SELECT count(*) FROM (SELECT {', '.join(keys)} FROM {source} WHERE NOT ({any_null})
                                GROUP BY ALL HAVING count(*) > 1)) AS dups
)"""


def _fk(table: str, source: str) -> str:
    bad = (f"(SELECT count(*) FROM {source} c WHERE c.hospital_id IS NULL OR NOT EXISTS "
           f"(SELECT 1 FROM silver_hospital p WHERE p.hospital_id = c.hospital_id))")
    return f"""SELECT '{table}' AS "table", 'fk(hospital_id)' AS "check", 'HARD' AS severity,
  CASE WHEN {bad} > 0 THEN 'fail' ELSE 'pass' END AS result, {bad} AS rows_failed,
  CASE WHEN {bad} > 0 THEN CAST({bad} AS VARCHAR) || ' rows reference missing parent' ELSE '' END
    AS detail"""


_AGE = f"((epoch_us({AS_OF}) - epoch_us(max(_ingest_ts))) // 86400000000)"
_FRESHNESS = f"""SELECT 'silver_hospital' AS "table", 'freshness(_ingest_ts)' AS "check",
  'WARN' AS severity,
  CASE WHEN max(_ingest_ts) IS NULL OR {_AGE} > 180 THEN 'warn' ELSE 'pass' END AS result,
  CAST(0 AS BIGINT) AS rows_failed,
  CASE WHEN max(_ingest_ts) IS NULL THEN 'no rows'
       WHEN {_AGE} > 180 THEN 'newest row is ' || CAST({_AGE} AS VARCHAR) || 'd old (> 180d)'
       ELSE CAST({_AGE} AS VARCHAR) || 'd old' END AS detail
FROM silver_hospital"""

_HOSPITAL_SUITE_BODY = " UNION ALL ".join([
    _pk("silver_hospital", "silver_hospital", ["hospital_id"]),
    _null_rate("silver_hospital", "silver_hospital", "state", "0", "0.0%"),
    _null_rate("silver_hospital", "silver_hospital", "hospital_name", "0.01", "1.0%"),
    _null_rate("silver_hospital", "silver_hospital", "overall_rating", "0.25", "25.0%"),
    _range("silver_hospital", "silver_hospital", "overall_rating", 1, 5),
    _FRESHNESS,
])

_MEASURE_SUITES_BODY = " UNION ALL ".join([
    _pk("silver_readmission_measure", "silver_readmission_measure",
        ["hospital_id", "measure_id", "start_date"]),
    _fk("silver_readmission_measure", "silver_readmission_measure"),
    _null_rate("silver_readmission_measure", "silver_readmission_measure",
               "predicted_readmission_rate", "0.15", "15.0%"),
    _pk("silver_patient_experience", "silver_patient_experience",
        ["hospital_id", "hcahps_measure_id"]),
    _fk("silver_patient_experience", "silver_patient_experience"),
    _range("silver_patient_experience", "silver_patient_experience", "top_box_percent", 0, 100),
    _pk("silver_care_measure", "silver_care_measure", ["hospital_id", "measure_id"]),
    _fk("silver_care_measure", "silver_care_measure"),
])

HOSPITAL_SUITE_SQL = f"WITH {CURATED_HOSPITALS_CTE} {_HOSPITAL_SUITE_BODY}"
MEASURE_SUITES_SQL = f"WITH {ALL_CURATED_CTE} {_MEASURE_SUITES_BODY}"

SURVEY_KEY_CHECK_SQL = f"""WITH survey_keys AS (
  SELECT {_key('facility_id')} AS hospital_id, hcahps_measure_id, _batch_id FROM patient_survey
) {_pk('patient_survey', 'survey_keys', ['hospital_id', 'hcahps_measure_id', '_batch_id'])}"""

READMISSION_NULL_RATE_SQL = f"""WITH {ALL_CURATED_CTE} {_null_rate(
    'silver_readmission_measure', 'silver_readmission_measure', 'predicted_readmission_rate',
    '0.15', '15.0%')}"""

RATING_RANGE_SQL = (f"WITH {CURATED_HOSPITALS_CTE} "
                    f"{_range('silver_hospital', 'silver_hospital', 'overall_rating', 1, 5)}")

CARE_REFERENTIAL_SQL = f"WITH {ALL_CURATED_CTE} {_fk('silver_care_measure', 'silver_care_measure')}"

HOSPITAL_FRESHNESS_SQL = f"WITH {CURATED_HOSPITALS_CTE} {_FRESHNESS}"

GATE_SQL = f"""WITH {ALL_CURATED_CTE}, results AS ({_HOSPITAL_SUITE_BODY} UNION ALL {_MEASURE_SUITES_BODY})
SELECT count(*) FILTER (WHERE severity = 'HARD' AND result = 'fail') AS hard_failures,
       count(*) FILTER (WHERE severity = 'HARD' AND result = 'fail') = 0 AS proceed
FROM results"""

FAILED_HOSPITAL_ROWS_SQL = f"""WITH {CURATED_HOSPITALS_CTE}
SELECT hospital_id, _batch_id AS batch_id, 'silver_hospital' AS "table",
       'null_rate(state)' AS "check", 'state' AS column_name, NULL AS value
FROM silver_hospital WHERE state IS NULL
UNION ALL
SELECT hospital_id, _batch_id, 'silver_hospital', 'null_rate(hospital_name)', 'hospital_name', NULL
FROM silver_hospital WHERE hospital_name IS NULL
UNION ALL
SELECT hospital_id, _batch_id, 'silver_hospital', 'null_rate(overall_rating)', 'overall_rating', NULL
FROM silver_hospital WHERE overall_rating IS NULL
UNION ALL
SELECT hospital_id, _batch_id, 'silver_hospital', 'range(overall_rating,1..5)', 'overall_rating',
       CAST(overall_rating AS VARCHAR)
FROM silver_hospital WHERE overall_rating < 1 OR overall_rating > 5"""


def _volume_source(t: str) -> str:
    return (f"SELECT '{t}' AS tbl, _batch_id, count(*) AS n, min(_ingest_ts) AS first_ts "
            f"FROM {t} GROUP BY _batch_id")


BATCH_VOLUME_SQL = f"""WITH vols AS (
  {' UNION ALL '.join(_volume_source(t) for t in
                      ('hospital_general', 'readmissions', 'patient_survey', 'timely_care'))}
), prev AS (
  SELECT *, lag(n) OVER (PARTITION BY tbl ORDER BY first_ts, _batch_id) AS p FROM vols
)
SELECT tbl AS "table", 'volume(_batch_id)' AS "check", 'WARN' AS severity, _batch_id AS batch_id,
       CASE WHEN p IS NULL OR abs(n - p) * 10 <= p THEN 'pass' ELSE 'warn' END AS result,
       CAST(0 AS BIGINT) AS rows_failed,
       CASE WHEN p IS NULL OR abs(n - p) * 10 <= p THEN ''
            ELSE CAST(n AS VARCHAR) || ' rows vs ' || CAST(p AS VARCHAR) || ' in previous batch'
       END AS detail
FROM prev"""

MEASURE_SOFT_FAILURES_SQL = f"""WITH {ALL_CURATED_CTE}
SELECT hospital_id, _batch_id AS batch_id, 'silver_readmission_measure' AS "table",
       'null_rate(predicted_readmission_rate)' AS "check",
       measure_id || '|' || CAST(start_date AS VARCHAR) AS row_key,
       'predicted_readmission_rate' AS column_name, NULL AS value
FROM silver_readmission_measure WHERE predicted_readmission_rate IS NULL
UNION ALL
SELECT hospital_id, _batch_id, 'silver_patient_experience', 'range(top_box_percent,0..100)',
       hcahps_measure_id, 'top_box_percent', CAST(top_box_percent AS VARCHAR)
FROM silver_patient_experience WHERE top_box_percent < 0 OR top_box_percent > 100"""
