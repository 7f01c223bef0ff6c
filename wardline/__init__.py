"""wardline: hospital-quality data pipeline on Apache Spark.

Raw quality extracts land in append-only raw tables, are cleaned and
upserted into curated tables, validated by data-quality checks with a
blocking gate, and summarised into a scorecard, peer benchmarks and
dashboard reports. Every step is a DataFrame job; storage is Parquet.
"""

__version__ = "0.1.0"
