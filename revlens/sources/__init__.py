"""Reading, ingesting and writing review data: Parquet, CSV and JSON."""
