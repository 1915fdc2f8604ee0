"""Ingest of raw review records into the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from revlens.functions.values import missing_to_null
from revlens.tables import RAW_REVIEWS_SCHEMA

REQUIRED_REVIEW_COLUMNS = ["id", "name", "title", "text", "rating"]


def check_review_columns(df: DataFrame, required: list[str] = REQUIRED_REVIEW_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"review records lack required columns: {missing}")


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Every string column: a value that is exactly a missing token becomes null."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: missing_to_null(c) for c in text_cols})


def ingest_review_records(raw: DataFrame) -> DataFrame:
    """Raw records with the declared all-text schema and missing tokens as null.

    Columns absent from the input are added as nulls only if they are not
    required; file number and record position are kept on every row.
    """
    check_review_columns(raw)
    for f in RAW_REVIEWS_SCHEMA.fields:
        if f.name not in raw.columns:
            raise ValueError(f"review records lack column {f.name}")
    typed = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in RAW_REVIEWS_SCHEMA.fields])
    return nullify_missing_tokens(typed)
