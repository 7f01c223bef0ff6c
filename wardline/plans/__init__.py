"""The hospital-quality pipeline: curated builds, scorecard, benchmarks, reports."""
