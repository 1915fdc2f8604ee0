"""Text, inspection and grouping jobs over the clean reviews and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import reference_sql as rsql
from revlens.functions.labels import rating_to_sentiment
from revlens.functions.text import (
    clean_product_name,
    clean_product_text,
    clean_summary,
    clean_text,
    merge_title_text,
    parse_list,
    product_text,
    sentiment_input,
    strip,
)
from revlens.functions.values import WS
from revlens.operators.dedup import dedup_by_text
from revlens.operators.filters import drop_empty_text
from revlens.operators.groups import group_examples, group_keywords
from revlens.operators.profiling import category_codes, null_profile, sample_rows, value_counts
from revlens.operators.usage import usage_ledger
from revlens.plans.enrich import labelled_reviews, saved_nearest_categories
from revlens.plans.prepare import clean_reviews, landing_reviews
from revlens.tables import load_table


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with ``review_text`` (title and text merged)."""
    return clean_reviews(spark, data_dir).withColumn("review_text", merge_title_text("title", "text"))


def categorized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with their nearest category (null without a vector)."""
    nearest = saved_nearest_categories(spark, data_dir).select("src_pos", "category")
    return clean_reviews(spark, data_dir).join(nearest, "src_pos", "left")


def product_texts(clean: DataFrame) -> DataFrame:
    """Distinct non-blank ``name. keys`` texts with their review counts."""
    texts = clean.select(product_text("name", "keys").alias("product_text"))
    texts = texts.filter(F.char_length(strip("product_text")) > 0)
    return texts.groupBy("product_text").agg(F.count(F.lit(1)).alias("review_count"))


def product_names(clean: DataFrame) -> DataFrame:
    """Distinct (name, keys) pairs with the simplified name and product text."""
    pairs = clean.select("name", "keys").distinct()
    cleaned = pairs.withColumn("product_clean", clean_product_name("name"))
    return cleaned.withColumn("product_text", clean_product_text("product_clean", "keys"))


# Jobs ------------------------------------------------------------------


def sentiment_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir).select(
        "src_pos", sentiment_input("title", "text").alias("sentiment_input")
    )


def merge_title_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_texts(spark, data_dir).select("src_pos", "review_text")


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_texts(spark, data_dir).select("src_pos", clean_text("review_text").alias("clean_text"))


def drop_empty_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_empty_text(review_texts(spark, data_dir), "review_text").select("src_pos", "review_text")


def dedup_by_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = drop_empty_text(review_texts(spark, data_dir), "review_text")
    return dedup_by_text(kept, "review_text", ["new_id"]).select("review_text", "dropped")


def product_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_texts(clean_reviews(spark, data_dir))


def clean_product_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_names(clean_reviews(spark, data_dir))


def rating_to_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir).select(
        "src_pos", "rating", rating_to_sentiment("rating").alias("reviews_sentiment")
    )


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(landing_reviews(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(labelled_reviews(spark, data_dir), "sentiment", "review_count")


def sample_rows_job(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return sample_rows(clean_reviews(spark, data_dir), n, seed).select("src_pos", "new_id", "name_title_text")


def cluster_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_keywords(categorized_reviews(spark, data_dir), "category", "text", "src_pos")


def cluster_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_examples(categorized_reviews(spark, data_dir), "category", "src_pos", ["text"])


def category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_codes(saved_nearest_categories(spark, data_dir)).select("src_pos", "category", "code")


def usage_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_ledger(load_table(spark, data_dir, "model_calls"))


def parse_category_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = load_table(spark, data_dir, "model_calls").filter(F.col("response").isNotNull())
    items = calls.select("call_id", F.posexplode(parse_list("response")).alias("pos", "item"))
    return items.select("call_id", (F.col("pos") + 1).cast("int").alias("position"), "item")


def clean_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts = load_table(spark, data_dir, "summary_drafts")
    return drafts.select("draft_id", "id", clean_summary("raw_text").alias("llm_summary"))


# Reference SQL (DuckDB, input tables as views) --------------------------

_C = rsql.CLEAN_CTES
_S = rsql.strip_sql

_MERGED = f"""{_C},
merged AS (
  SELECT clean.*, concat_ws('. ',
      nullif({_S("coalesce(title, '')")}, ''), nullif({_S("coalesce(text, '')")}, '')) AS review_text
  FROM clean)"""

SENTIMENT_INPUT_SQL = f"""WITH {_C}
SELECT src_pos, substring({_S("concat_ws(' ', title, text)")}, 1, 1000) AS sentiment_input FROM clean"""

MERGE_TITLE_TEXT_SQL = f"WITH {_MERGED} SELECT src_pos, review_text FROM merged"

CLEAN_TEXT_SQL = f"""WITH {_MERGED}
SELECT src_pos, {_S(f"regexp_replace(regexp_replace(lower(review_text), '[^\\p{{L}}\\p{{N}}_{WS}''.,!?-]', ' ', 'g'), '[{WS}]+', ' ', 'g')")}
  AS clean_text FROM merged"""

DROP_EMPTY_TEXT_SQL = f"WITH {_MERGED} SELECT src_pos, review_text FROM merged WHERE length(review_text) > 0"

DEDUP_BY_TEXT_SQL = f"""WITH {_MERGED}
SELECT review_text, count(*) - 1 AS dropped FROM merged WHERE length(review_text) > 0 GROUP BY review_text"""

PRODUCT_TEXT_SQL = f"""WITH {_C},
texts AS (
  SELECT CASE WHEN {_S("coalesce(keys, '')")} <> ''
    THEN {_S("coalesce(name, '')")} || '. ' || {_S("coalesce(keys, '')")}
    ELSE {_S("coalesce(name, '')")} END AS product_text FROM clean)
SELECT product_text, count(*) AS review_count FROM texts WHERE length({_S("product_text")}) > 0
GROUP BY product_text"""

_PRODUCT_CLEAN = "trim(regexp_replace(regexp_replace(lower(name), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g'), ' ')"
for _w in ["amazon", "fire", "kindle", "echo", "new", "all", "thgeneration"]:
    _PRODUCT_CLEAN = f"replace({_PRODUCT_CLEAN}, '{_w}', '')"

CLEAN_PRODUCT_NAME_SQL = f"""WITH {_C},
pairs AS (SELECT DISTINCT name, keys FROM clean),
cleaned AS (SELECT name, keys, trim({_PRODUCT_CLEAN}, ' ') AS product_clean FROM pairs)
SELECT name, keys, product_clean, {_S("product_clean || ' ' || coalesce(keys, '')")} AS product_text FROM cleaned"""

RATING_TO_SENTIMENT_SQL = f"""WITH {_C}
SELECT src_pos, rating, CASE WHEN rating IN (1, 2) THEN 'negative' WHEN rating = 3 THEN 'neutral'
  WHEN rating IN (4, 5) THEN 'positive' END AS reviews_sentiment FROM clean"""

VALUE_COUNTS_SQL = f"""WITH {rsql.REFINED_CTES}
SELECT sentiment, count(*) AS review_count FROM attached GROUP BY sentiment"""

SAMPLE_ROWS_SQL = f"""WITH {_C}
SELECT src_pos, CAST(new_id AS BIGINT) AS new_id, name_title_text FROM clean
ORDER BY md5('42:' || CAST(src_pos AS VARCHAR)), src_pos LIMIT 5"""

_CATEGORIZED = f"""{_C}, {rsql.NEAREST_CTE},
categorized AS (SELECT clean.*, nearest.category FROM clean LEFT JOIN nearest USING (src_pos))"""

CLUSTER_EXAMPLES_SQL = f"""WITH {_CATEGORIZED}
SELECT category, CAST(position AS INTEGER) AS position, src_pos, text FROM (
  SELECT category, src_pos, text, row_number() OVER (PARTITION BY category ORDER BY src_pos) AS position
  FROM categorized WHERE category IS NOT NULL) WHERE position <= 5"""

CLUSTER_KEYWORDS_SQL = f"""WITH {_CATEGORIZED},
tokens AS (
  SELECT category, src_pos, unnest(regexp_extract_all(lower(text), '[a-z]{{3,}}')) AS word,
    unnest(generate_series(1, len(regexp_extract_all(lower(text), '[a-z]{{3,}}')))) AS pos
  FROM categorized WHERE category IS NOT NULL),
counts AS (
  SELECT category, word, count(*) AS n, min((src_pos, pos)) AS first_seen FROM tokens GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, first_seen) AS rk FROM counts),
groups AS (SELECT DISTINCT category FROM categorized WHERE category IS NOT NULL)
SELECT g.category,
  coalesce((SELECT string_agg(word, ', ' ORDER BY rk) FROM ranked r WHERE r.category = g.category AND rk <= 5), '')
    AS cluster_label,
  (SELECT count(*) FROM counts c WHERE c.category = g.category) AS words
FROM groups g"""

CATEGORY_CODES_SQL = f"""WITH {rsql.NEAREST_CTE},
codes AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT category FROM nearest WHERE category IS NOT NULL))
SELECT src_pos, nearest.category, CAST(coalesce(codes.code, -1) AS INTEGER) AS code
FROM nearest LEFT JOIN codes USING (category)"""

USAGE_LEDGER_SQL = """WITH per_batch AS (
  SELECT kind, batch_no, count(*) AS calls, count(error) AS failed_calls,
    CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS input_tokens,
    CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS output_tokens,
    CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens
  FROM model_calls GROUP BY ALL),
costed AS (
  SELECT *, CASE WHEN kind = 'embeddings'
    THEN round(CAST(total_tokens AS DOUBLE) / 1e6 * 2e-2, 6)
    ELSE CAST(total_tokens AS DOUBLE) / 1e6 * 15e-2 END AS cost FROM per_batch)
SELECT kind, batch_no, calls, failed_calls, input_tokens, output_tokens, total_tokens, cost,
  CAST(sum(total_tokens) OVER (PARTITION BY kind ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS running_tokens,
  sum(cost) OVER (PARTITION BY kind ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS running_cost
FROM costed"""

PARSE_CATEGORY_LIST_SQL = f"""WITH pieces AS (
  SELECT call_id, {_S("unnest(string_split(response, ','))")} AS item,
    unnest(generate_series(1, len(string_split(response, ','))))  AS idx
  FROM model_calls WHERE response IS NOT NULL),
firsts AS (SELECT call_id, item, min(idx) AS idx FROM pieces WHERE item <> '' GROUP BY ALL)
SELECT call_id, CAST(row_number() OVER (PARTITION BY call_id ORDER BY idx) AS INTEGER) AS position, item
FROM firsts"""

CLEAN_SUMMARY_SQL = f"""SELECT draft_id, id,
  {_S(f"regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_text, '<[^>]+>', '', 'g'), '^[A-Za-z]\\.[{WS}]*', ''), '\\.[{WS}]*,', '.', 'g'), '\\n+', ' ', 'g')")}
    AS llm_summary
FROM summary_drafts"""

NULL_PROFILE_SQL = "WITH " + _C + ", profile AS (" + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM landing"
    for i, c in enumerate(
        ["src_pos", "src_file", *rsql.RAW_REVIEW_TEXT_COLUMNS, "review_date", "arrived_at"]
    )
) + ") SELECT * FROM profile"
