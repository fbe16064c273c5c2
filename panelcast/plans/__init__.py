"""End-to-end jobs: each takes a SparkSession and input/output locations."""
