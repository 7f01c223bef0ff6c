"""Independent SQL (DuckDB dialect) for the raw-table reports."""

from wardline.plans.silver_sql import CURATED_HOSPITALS_CTE, _key

RAW = ("hospital_general", "readmissions", "patient_survey", "timely_care")
MEASURE_RAW = ("readmissions", "patient_survey", "timely_care")

BATCH_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, _batch_id, count(*) AS rows FROM {t} GROUP BY _batch_id" for t in RAW)

INGEST_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, count(*) AS n, count(DISTINCT _batch_id) AS batches, "
    f"max(_ingest_ts) AS latest FROM {t}" for t in RAW) + " ORDER BY tbl"

HOSPITAL_BATCH_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_ingest_ts, _batch_id) AS INTEGER) AS version,
       _batch_id, first_ingest_ts, rows
FROM (SELECT _batch_id, min(_ingest_ts) AS first_ingest_ts, count(*) AS rows
      FROM hospital_general GROUP BY _batch_id)"""

ORPHAN_FACILITIES_SQL = f"WITH {CURATED_HOSPITALS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{t}' AS source, hid AS hospital_id, count(*) AS rows,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
FROM (SELECT {_key('facility_id')} AS hid, _ingest_ts FROM {t})
WHERE hid IS NOT NULL AND hid NOT IN (SELECT hospital_id FROM silver_hospital)
GROUP BY hid""" for t in MEASURE_RAW)

_WORDINGS = {"readmissions": ("measure_id", "measure_name"),
             "patient_survey": ("hcahps_measure_id", "hcahps_question"),
             "timely_care": ("measure_id", "measure_name")}

VOCABULARY_MAP_SQL = "WITH words AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source, trim({m}) AS measure_id, trim({w}) AS raw_name, count(*) AS rows "
    f"FROM {t} GROUP BY ALL" for t, (m, w) in _WORDINGS.items()) + """)
SELECT w.source, w.measure_id, w.raw_name, w.rows, v.measure_name IS NOT NULL AS mapped,
       CASE WHEN v.measure_name IS NOT NULL THEN v.canonical_name ELSE w.raw_name END
         AS canonical_name,
       v.measure_id AS vocab_measure_id
FROM words w LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY lower(measure_name)
                               ORDER BY measure_name, measure_id) AS place
  FROM measure_vocabulary) v ON v.place = 1 AND lower(w.raw_name) = lower(v.measure_name)"""


def _hospitals_over(where: str) -> str:
    """The curated hospital CTE over the raw rows matching ``where``."""
    return CURATED_HOSPITALS_CTE.replace(
        "FROM hospital_general", f"FROM (SELECT * FROM hospital_general WHERE {where})")


SNAPSHOT_2022_SQL = (
    f"WITH {_hospitals_over(chr(39).join(['_ingest_ts <= TIMESTAMPTZ ', '2022-12-31 23:59:59+00', '']))} "
    "SELECT * FROM silver_hospital")

_CUTOFF = "TIMESTAMPTZ '2022-07-01 00:00:00+00'"

INCREMENTAL_MERGE_SQL = f"""WITH
target AS (WITH {_hospitals_over('_ingest_ts <= ' + _CUTOFF)} SELECT * FROM silver_hospital),
incoming AS (WITH {_hospitals_over('_ingest_ts > ' + _CUTOFF)} SELECT * FROM silver_hospital)
SELECT * FROM incoming
UNION ALL
SELECT * FROM target WHERE hospital_id NOT IN (SELECT hospital_id FROM incoming)"""

_COMPARED = sorted(["hospital_name", "state", "city", "address", "zip_code", "hospital_type",
                    "hospital_ownership", "county", "phone", "has_emergency_services",
                    "is_overall_rating_suppressed", "overall_rating"])
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)
_BOUNDS = """(SELECT _batch_id, min(_ingest_ts) AS t FROM hospital_general GROUP BY _batch_id)"""

HOSPITAL_BATCH_DIFF_SQL = f"""WITH
first_batch AS (SELECT _batch_id FROM {_BOUNDS} ORDER BY t, _batch_id LIMIT 1),
last_batch AS (SELECT _batch_id FROM {_BOUNDS} ORDER BY t DESC, _batch_id DESC LIMIT 1),
side_a AS (WITH {_hospitals_over('_batch_id = (SELECT _batch_id FROM first_batch)')}
           SELECT * FROM silver_hospital),
side_b AS (WITH {_hospitals_over('_batch_id = (SELECT _batch_id FROM last_batch)')}
           SELECT * FROM silver_hospital),
j AS (
  SELECT coalesce(a.hospital_id, b.hospital_id) AS hospital_id,
         a.hospital_id IS NOT NULL AS in_a, b.hospital_id IS NOT NULL AS in_b,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS diffs
  FROM side_a a FULL OUTER JOIN side_b b ON a.hospital_id = b.hospital_id
)
SELECT hospital_id,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_a OR NOT in_b OR len(diffs) > 0"""
