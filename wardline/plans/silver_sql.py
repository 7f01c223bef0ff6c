"""Independent SQL (DuckDB dialect) for the curated tables, used to test the builds.

Each constant is a list of common table expressions over the raw tables,
registered as views under their table names. They state the cleaning
rules independently of the DataFrame code.
"""

from wardline.sources.raw import SOURCE_COLUMNS


def _newest_order(table: str) -> str:
    src = ", ".join(f"{c} DESC NULLS LAST" for c in SOURCE_COLUMNS[table])
    return f"_ingest_ts DESC, _batch_id DESC, _source_file DESC, {src}"


def _key(col: str, width: int = 6) -> str:
    t = f"trim({col})"
    return (f"NULLIF(CASE WHEN regexp_matches({t}, '^[0-9]+$') AND length({t}) < {width} "
            f"THEN lpad({t}, {width}, '0') ELSE {t} END, '')")


def _plain_decimal(col: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(38,10)) END")


def _fit(expr: str, p: int, s: int) -> str:
    bound = 10 ** (p - s)
    return (f"CASE WHEN abs(round({expr}, {s})) < {bound} "
            f"THEN CAST(round({expr}, {s}) AS DECIMAL({p},{s})) END")


def _date(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def _digits_int(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '^[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END"


CURATED_HOSPITALS_CTE = f"""
hosp_keyed AS (
  SELECT *, {_key('facility_id')} AS hospital_id FROM hospital_general
),
hosp_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY {_newest_order('hospital_general')}) AS rn
    FROM hosp_keyed WHERE hospital_id IS NOT NULL
  ) WHERE rn = 1
),
silver_hospital AS (
  SELECT hospital_id,
         trim(facility_name) AS hospital_name,
         upper(trim(state)) AS state,
         trim(city_town) AS city,
         trim(address) AS address,
         CASE WHEN regexp_matches(trim(zip_code), '^[0-9]+$') AND length(trim(zip_code)) < 5
              THEN lpad(trim(zip_code), 5, '0') ELSE trim(zip_code) END AS zip_code,
         trim(hospital_type) AS hospital_type,
         trim(hospital_ownership) AS hospital_ownership,
         trim(county_parish) AS county,
         trim(telephone_number) AS phone,
         CASE WHEN emergency_services IS NULL THEN NULL
              ELSE upper(trim(emergency_services)) = 'YES' END AS has_emergency_services,
         CASE WHEN hospital_overall_rating IS NULL THEN NULL
              ELSE hospital_overall_rating IN ('Not Available', 'N/A', '*') END
           AS is_overall_rating_suppressed,
         CASE WHEN regexp_matches(trim(hospital_overall_rating), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(hospital_overall_rating) AS INTEGER) END AS overall_rating,
         _ingest_ts, _batch_id
  FROM hosp_newest WHERE state IS NOT NULL
)"""

CURATED_READMISSIONS_CTE = f"""
readm_keyed AS (
  SELECT *, {_key('facility_id')} AS hospital_id, trim(measure_id) AS measure_key,
         {_date('start_date')} AS start_key
  FROM readmissions
),
readm_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id, measure_key, start_key
                                 ORDER BY {_newest_order('readmissions')}) AS rn
    FROM readm_keyed
    WHERE hospital_id IS NOT NULL AND measure_key IS NOT NULL AND start_key IS NOT NULL
  ) WHERE rn = 1
),
silver_readmission_measure AS (
  SELECT r.hospital_id, r.measure_key AS measure_id, trim(r.measure_name) AS measure_name,
         r.start_key AS start_date, {_date('r.end_date')} AS end_date,
         {_fit(_plain_decimal('r.excess_readmission_ratio', 5, 4), 5, 4)} AS excess_readmission_ratio,
         {_fit(_plain_decimal('r.predicted_readmission_rate', 5, 4), 5, 4)} AS predicted_readmission_rate,
         {_fit(_plain_decimal('r.expected_readmission_rate', 5, 4), 5, 4)} AS expected_readmission_rate,
         {_digits_int('r.number_of_discharges')} AS number_of_discharges,
         h.state AS state, r._ingest_ts, r._batch_id
  FROM readm_newest r LEFT JOIN silver_hospital h ON r.hospital_id = h.hospital_id
)"""

CURATED_PATIENT_EXPERIENCE_CTE = f"""
survey_keyed AS (
  SELECT *, {_key('facility_id')} AS hospital_id, trim(hcahps_measure_id) AS measure_key
  FROM patient_survey
),
survey_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id, measure_key
                                 ORDER BY {_newest_order('patient_survey')}) AS rn
    FROM survey_keyed WHERE hospital_id IS NOT NULL AND measure_key IS NOT NULL
  ) WHERE rn = 1
),
silver_patient_experience AS (
  SELECT s.hospital_id, s.measure_key AS hcahps_measure_id,
         trim(s.hcahps_question) AS hcahps_question,
         {_fit(_plain_decimal('s.top_box_percent', 5, 2), 5, 2)} AS top_box_percent,
         {_fit(_plain_decimal('s.bottom_box_percent', 5, 2), 5, 2)} AS bottom_box_percent,
         {_fit(_plain_decimal('s.response_rate_percent', 5, 2), 5, 2)} AS response_rate_percent,
         h.state AS state, s._ingest_ts, s._batch_id
  FROM survey_newest s LEFT JOIN silver_hospital h ON s.hospital_id = h.hospital_id
)"""

CURATED_CARE_CTE = f"""
care_keyed AS (
  SELECT *, {_key('facility_id')} AS hospital_id, trim(measure_id) AS measure_key
  FROM timely_care
),
care_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id, measure_key
                                 ORDER BY {_newest_order('timely_care')}) AS rn
    FROM care_keyed WHERE hospital_id IS NOT NULL AND measure_key IS NOT NULL
  ) WHERE rn = 1
),
silver_care_measure AS (
  SELECT c.hospital_id, c.measure_key AS measure_id, trim(c.measure_name) AS measure_name,
         trim(c.score) AS score, {_digits_int('c.sample')} AS sample,
         trim(c.footnote) AS footnote, h.state AS state, c._ingest_ts, c._batch_id
  FROM care_newest c LEFT JOIN silver_hospital h ON c.hospital_id = h.hospital_id
)"""

ALL_CURATED_CTE = ",".join([CURATED_HOSPITALS_CTE, CURATED_READMISSIONS_CTE,
                            CURATED_PATIENT_EXPERIENCE_CTE, CURATED_CARE_CTE])

CURATED_HOSPITALS_SQL = f"WITH {CURATED_HOSPITALS_CTE} SELECT * FROM silver_hospital"
CURATED_READMISSIONS_SQL = (f"WITH {CURATED_HOSPITALS_CTE}, {CURATED_READMISSIONS_CTE} "
                            "SELECT * FROM silver_readmission_measure")
CURATED_PATIENT_EXPERIENCE_SQL = (f"WITH {CURATED_HOSPITALS_CTE}, {CURATED_PATIENT_EXPERIENCE_CTE} "
                                  "SELECT * FROM silver_patient_experience")
CURATED_CARE_SQL = (f"WITH {CURATED_HOSPITALS_CTE}, {CURATED_CARE_CTE} "
                    "SELECT * FROM silver_care_measure")

CURATED_MEASURES_SQL = f"""WITH {ALL_CURATED_CTE}
SELECT 'silver_readmission_measure' AS "table", hospital_id, measure_id, start_date,
       CAST(predicted_readmission_rate AS VARCHAR) AS value, state, _ingest_ts, _batch_id
FROM silver_readmission_measure
UNION ALL
SELECT 'silver_patient_experience', hospital_id, hcahps_measure_id, NULL,
       CAST(top_box_percent AS VARCHAR), state, _ingest_ts, _batch_id
FROM silver_patient_experience
UNION ALL
SELECT 'silver_care_measure', hospital_id, measure_id, NULL, score, state, _ingest_ts, _batch_id
FROM silver_care_measure"""
