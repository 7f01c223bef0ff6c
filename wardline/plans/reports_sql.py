"""Independent SQL (DuckDB dialect) for the dashboard and summary queries."""

from wardline.plans.gold_sql import BENCHMARKS_CTE, SCORECARD_CTE
from wardline.plans.silver_sql import ALL_CURATED_CTE, CURATED_HOSPITALS_CTE
from wardline.plans.silver_sql import _key as silver_key


def _half_up_ratio(num: str, den: str, s: int) -> str:
    """num / den rounded half up to s places (num scaled to an integer first), as DOUBLE."""
    n = f"CAST(round(({num}) * 10000) AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) * {10 ** s} + {d} * 10000) // (2 * {d} * 10000)))"
    return f"CASE WHEN {den} > 0 THEN CAST({q} AS DOUBLE) / {10 ** s} END"


HOSPITAL_COUNT_SQL = f"""WITH {SCORECARD_CTE}
SELECT count(DISTINCT hospital_id) AS hospitals_tracked FROM scorecard"""

AVERAGE_RATING_SQL = f"""WITH {SCORECARD_CTE}
SELECT {_half_up_ratio('sum(overall_rating)', 'count(overall_rating)', 2)} AS avg_overall_rating
FROM scorecard"""

STATE_RATINGS_SQL = f"""WITH {SCORECARD_CTE}
SELECT state, count(*) AS n_hospitals,
       {_half_up_ratio('sum(overall_rating)', 'count(overall_rating)', 2)} AS avg_rating,
       {_half_up_ratio('100 * sum(readmission_rate_overall)', 'count(readmission_rate_overall)', 2)}
         AS avg_readmission_pct
FROM scorecard WHERE overall_rating IS NOT NULL
GROUP BY state ORDER BY n_hospitals DESC, state ASC"""


def _peers(direction: str) -> str:
    return f"""WITH {BENCHMARKS_CTE}
SELECT hospital_name, state, hospital_type, overall_rating,
       round(overall_rating_pctile, 1) AS peer_pctile, peer_group_size
FROM benchmarks WHERE peer_group_size >= 10
ORDER BY overall_rating_pctile {direction}, hospital_id ASC LIMIT 10"""


TOP_PEERS_SQL = _peers("DESC")
BOTTOM_PEERS_SQL = _peers("ASC")

PERCENTILE_HISTOGRAM_SQL = f"""WITH {BENCHMARKS_CTE}
SELECT CAST(5 * floor(overall_rating_pctile / 5) AS BIGINT) AS pctile_band,
       count(*) AS n_hospitals
FROM benchmarks GROUP BY 1 ORDER BY 1"""

READMISSION_BY_TYPE_SQL = f"""WITH {SCORECARD_CTE}
SELECT hospital_type,
       {_half_up_ratio('100 * sum(readmission_rate_overall)', 'count(*)', 2)} AS avg_readmission_pct,
       count(*) AS n
FROM scorecard WHERE readmission_rate_overall IS NOT NULL
GROUP BY hospital_type ORDER BY avg_readmission_pct DESC, hospital_type ASC"""

STATE_LOOKUP_TX_SQL = f"""WITH {BENCHMARKS_CTE}
SELECT s.hospital_name, s.state, s.hospital_type, s.overall_rating,
       CAST(round(s.readmission_rate_overall * 100, 2) AS DOUBLE) AS readmission_pct,
       s.hcahps_overall_topbox AS patient_exp_topbox_pct,
       round(b.overall_rating_pctile, 1) AS peer_pctile
FROM scorecard s LEFT JOIN benchmarks b ON s.hospital_id = b.hospital_id AND s.year = b.year
WHERE s.state = 'TX'
ORDER BY s.overall_rating DESC NULLS LAST, s.hospital_name ASC, s.hospital_id ASC"""

STATE_SUMMARY_SQL = f"""WITH {SCORECARD_CTE}
SELECT state, count(*) AS n_hospitals, avg(overall_rating) AS avg_rating
FROM scorecard GROUP BY state ORDER BY n_hospitals DESC, state ASC LIMIT 15"""

# With places from 1 and n hospitals, the mean percentile is 100 x sum(place - 1) / (n x (n - 1)).
PEER_GROUP_SUMMARY_SQL = f"""WITH {SCORECARD_CTE},
places AS (SELECT state, hospital_type, rank() OVER (
             PARTITION BY state, hospital_type ORDER BY overall_rating ASC NULLS LAST) - 1 AS ahead
           FROM scorecard),
sums AS (SELECT state, hospital_type, CAST(sum(ahead) AS HUGEINT) AS ahead, count(*) AS n
         FROM places GROUP BY state, hospital_type)
SELECT state, hospital_type, CAST(n AS DOUBLE) AS peer_size,
       CASE WHEN n = 1 THEN 0.0
            ELSE ((2000 * ahead + n * (n - 1)) // (2 * n * (n - 1))) / 10.0 END AS avg_pctile
FROM sums
ORDER BY peer_size DESC, state ASC, hospital_type ASC LIMIT 20"""

TOP_RATED_VA_SQL = f"""WITH {CURATED_HOSPITALS_CTE}
SELECT hospital_id, hospital_name, state, city, hospital_type,
       is_overall_rating_suppressed, overall_rating
FROM silver_hospital WHERE state = 'VA'
ORDER BY overall_rating DESC NULLS LAST, hospital_id ASC LIMIT 20"""

KEY_UNIQUENESS_SQL = f"""WITH {CURATED_HOSPITALS_CTE}
SELECT count(*) AS total_rows, count(DISTINCT hospital_id) AS unique_hospitals
FROM silver_hospital"""

COVERAGE_SQL = f"""WITH {CURATED_HOSPITALS_CTE}
SELECT count(*) AS hospitals, count(DISTINCT state) AS n_states FROM silver_hospital"""

STATE_MEASURE_BENCHMARKS_SQL = f"""WITH {ALL_CURATED_CTE},
vals AS (
  SELECT state, measure_id, 'readmission' AS domain, hospital_id,
         CAST(predicted_readmission_rate AS DOUBLE) AS value FROM silver_readmission_measure
  UNION ALL
  SELECT state, hcahps_measure_id, 'patient_experience', hospital_id,
         CAST(top_box_percent AS DOUBLE) FROM silver_patient_experience
  UNION ALL
  SELECT state, measure_id, 'timely_care', hospital_id,
         CASE WHEN regexp_matches(score, '^[+-]?[0-9]+(\\.[0-9]+)?$')
              THEN TRY_CAST(score AS DOUBLE) END FROM silver_care_measure
)
SELECT state, measure_id, domain, count(DISTINCT hospital_id) AS n_hospitals,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM vals WHERE state IS NOT NULL AND value IS NOT NULL
GROUP BY state, measure_id, domain"""

HEART_OUTCOMES_VA_SQL = f"""WITH {SCORECARD_CTE}
SELECT hospital_id, hospital_name, hospital_type,
       excess_readmission_ratio_heart_attack AS excess_ratio,
       CAST(rank() OVER (ORDER BY excess_readmission_ratio_heart_attack) AS INTEGER) AS outcome_rank
FROM scorecard WHERE state = 'VA' AND excess_readmission_ratio_heart_attack IS NOT NULL"""

RATED_ONLY_PERCENTILE_SQL = f"""WITH {SCORECARD_CTE},
rated AS (
  SELECT hospital_id, year,
    CASE WHEN count(*) OVER (PARTITION BY state, hospital_type) = 1 THEN 0.0
         ELSE 100 * percent_rank() OVER (PARTITION BY state, hospital_type
                                         ORDER BY overall_rating) END AS rated_pctile
  FROM scorecard WHERE overall_rating IS NOT NULL
)
SELECT s.hospital_id, s.year, s.state, s.hospital_type, s.overall_rating, r.rated_pctile,
       count(*) OVER (PARTITION BY s.state, s.hospital_type) AS peer_group_size
FROM scorecard s LEFT JOIN rated r ON s.hospital_id = r.hospital_id AND s.year = r.year"""

PEER_BENCHMARKS_LONG_SQL = f"""WITH {BENCHMARKS_CTE}
SELECT hospital_id, year, state, 'overall_rating' AS metric,
       CAST(overall_rating AS DOUBLE) AS value, overall_rating_pctile AS peer_percentile,
       peer_group_size FROM benchmarks
UNION ALL
SELECT hospital_id, year, state, 'readmission_rate_overall', CAST(readmission_rate_overall AS DOUBLE),
       readmission_rate_pctile, peer_group_size FROM benchmarks
UNION ALL
SELECT hospital_id, year, state, 'hcahps_overall_topbox', CAST(hcahps_overall_topbox AS DOUBLE),
       patient_experience_pctile, peer_group_size FROM benchmarks"""

LATEST_QUALITY_RUN_SQL = """
SELECT run_ts, batch_id, "table", "check", severity, result, rows_failed, detail
FROM dq_run_summary WHERE batch_id = (SELECT max(batch_id) FROM dq_run_summary)
ORDER BY severity DESC, result ASC, "table" ASC, "check" ASC"""

RECENT_QUALITY_RESULTS_SQL = """
SELECT batch_id, "table", "check", severity, result, rows_failed
FROM dq_run_summary ORDER BY run_ts DESC, batch_id DESC, "table" ASC, "check" ASC LIMIT 50"""

_BEDS_CTE = f"""{CURATED_HOSPITALS_CTE},
valid_beds AS (
  SELECT * FROM (
    SELECT {silver_key('facility_id')} AS hospital_id, fiscal_year, reported_at, beds,
           row_number() OVER (PARTITION BY {silver_key('facility_id')}
                              ORDER BY fiscal_year DESC, reported_at DESC, beds DESC) AS rn
    FROM bed_counts WHERE beds BETWEEN 1 AND 5000
  ) WHERE rn = 1 AND hospital_id IS NOT NULL
),
bands AS (
  SELECT h.hospital_id, b.beds AS bed_count,
         CASE WHEN b.beds IS NULL THEN NULL WHEN b.beds < 100 THEN '<100'
              WHEN b.beds < 300 THEN '100-299' ELSE '300+' END AS size_band
  FROM silver_hospital h LEFT JOIN valid_beds b ON h.hospital_id = b.hospital_id
)"""

BED_SIZE_BANDS_SQL = f"WITH {_BEDS_CTE} SELECT * FROM bands"

PERCENTILE_BY_SIZE_SQL = f"""WITH {SCORECARD_CTE},
valid_beds AS (
  SELECT * FROM (
    SELECT {silver_key('facility_id')} AS hospital_id, beds,
           row_number() OVER (PARTITION BY {silver_key('facility_id')}
                              ORDER BY fiscal_year DESC, reported_at DESC, beds DESC) AS rn
    FROM bed_counts WHERE beds BETWEEN 1 AND 5000
  ) WHERE rn = 1
),
banded AS (
  SELECT s.*, CASE WHEN b.beds IS NULL THEN NULL WHEN b.beds < 100 THEN '<100'
                   WHEN b.beds < 300 THEN '100-299' ELSE '300+' END AS size_band
  FROM scorecard s LEFT JOIN valid_beds b ON s.hospital_id = b.hospital_id
)
SELECT hospital_id, year, state, hospital_type, size_band, overall_rating,
       100 * percent_rank() OVER (PARTITION BY state, hospital_type, size_band
                                  ORDER BY overall_rating ASC NULLS LAST) AS overall_rating_pctile,
       count(*) OVER (PARTITION BY state, hospital_type, size_band) AS peer_group_size
FROM banded"""

READMISSION_TRENDS_SQL = f"""WITH {ALL_CURATED_CTE}
SELECT hospital_id, measure_id, start_date, end_date, state, predicted_readmission_rate,
       excess_readmission_ratio,
       lag(predicted_readmission_rate) OVER w AS previous_rate,
       CAST(predicted_readmission_rate - lag(predicted_readmission_rate) OVER w AS DECIMAL(6,4))
         AS rate_change,
       CAST(row_number() OVER w AS INTEGER) AS period_index
FROM silver_readmission_measure
WINDOW w AS (PARTITION BY hospital_id, measure_id ORDER BY start_date)"""

READMISSION_TREND_SUMMARY_SQL = f"""WITH trend AS ({READMISSION_TRENDS_SQL})
SELECT state, measure_id, count(*) AS changes, count(DISTINCT hospital_id) AS n_hospitals,
       count(*) FILTER (WHERE rate_change < 0) AS improved,
       count(*) FILTER (WHERE rate_change > 0) AS worsened,
       count(*) FILTER (WHERE rate_change = 0) AS unchanged,
       avg(CAST(rate_change AS DOUBLE)) AS mean_change
FROM trend WHERE rate_change IS NOT NULL GROUP BY state, measure_id"""
