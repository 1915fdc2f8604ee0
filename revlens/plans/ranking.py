"""Ranking jobs: rollup, scoreboard, best and worst products, digests.

The selected products (best and worst) are few, so they are written as a
stage: later joins then see their real size, and the digest tables are on
storage before any summary is generated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revlens import reference_sql as rsql
from revlens import storage
from revlens.functions.text import category_id, digest_chars, summary_prompt
from revlens.operators.digest import representative_reviews, review_digest, reviews_of_products
from revlens.operators.filters import min_support
from revlens.operators.ranking import (
    CAT,
    SCOREBOARD_COLUMNS,
    SELECTED_COLUMNS,
    best_products,
    category_totals,
    modal_attributes,
    present_scoreboard,
    presented_positions,
    product_rollup,
    product_scores,
    rank_in_category,
    review_quotas,
    selected_products,
    sentiment_ratios,
    worst_products,
)
from revlens.plans.enrich import ENRICH_TABLES, refined_reviews
from revlens.plans.prepare import clean_reviews
from revlens.tables import tables_fingerprint

DIGEST_COLUMNS = [
    "side",
    "category_id",
    CAT,
    "id",
    "count_new_id",
    "name",
    "imageURLs",
    "summary_reviews_string",
]


@dataclass(frozen=True)
class Ranking:
    """The ranked products of a table of refined reviews, whose texts are in ``clean``.

    ``key`` names the reviews by what they were made from; every table is written
    once under it and read back by whatever needs it next.
    """

    reviews: DataFrame
    clean: DataFrame
    key: str

    def _stage(self, name: str, build: Callable[[], DataFrame], *params: object, partition_by: list[str] | None = None) -> DataFrame:
        spark = self.reviews.sparkSession
        path = storage.stage_path(spark, name, storage.fingerprint(self.key, params))
        return storage.read_or_build(spark, path, build, partition_by)

    def rollup(self) -> DataFrame:
        return product_rollup(self.reviews)

    def scored_products(self, n: int = 5) -> DataFrame:
        """Supported products with totals, ratios and scores.

        Product rows, not reviews: ranking reads this table several times
        (score quantiles, bucket sizes, rows), so it is read from storage rather
        than recomputed from the reviews each time.
        """
        return self._stage(
            "scored_products", lambda: product_scores(sentiment_ratios(category_totals(min_support(self.rollup(), n)))), n
        )

    def board(self) -> DataFrame:
        def build() -> DataFrame:
            ranked = rank_in_category(self.scored_products()).withColumn("category_id", category_id(CAT, "id"))
            return ranked.select(*SCOREBOARD_COLUMNS)

        return self._stage("scoreboard", build)

    def selected(self, k: int = 3) -> DataFrame:
        """Best and worst products with their quotas."""
        return self._stage("selected_products", lambda: review_quotas(selected_products(self.board(), k)), k)

    def picks(self) -> DataFrame:
        return representative_reviews(self.selected(), self.reviews)

    def picked_texts(self) -> DataFrame:
        """The picks with their texts.  Read from storage, the few picks are known to be
        few, and are sent to the texts."""
        return self._stage("picked_reviews", self.picks).join(self.clean.select("src_pos", "name_title_text"), "src_pos")

    def digests(self) -> DataFrame:
        """Best and worst digest rows."""

        def build() -> DataFrame:
            text = review_digest(self.selected(), self.picked_texts())
            return self.selected().join(text, ["side", CAT, "id"], "left").select(*DIGEST_COLUMNS)

        return self._stage("product_digests", build, partition_by=["side"]).select(*DIGEST_COLUMNS)


def saved_ranking(spark: SparkSession, data_dir: str) -> Ranking:
    """The ranking by the saved scores and vectors of ``data_dir``."""
    return Ranking(refined_reviews(spark, data_dir), clean_reviews(spark, data_dir), tables_fingerprint(spark, data_dir, ENRICH_TABLES))


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_ranking(spark, data_dir).rollup()


def scored_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return saved_ranking(spark, data_dir).scored_products(n)


def board(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_ranking(spark, data_dir).board()


def selected(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return saved_ranking(spark, data_dir).selected(k)


def picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_ranking(spark, data_dir).picks()


def digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_ranking(spark, data_dir).digests()


def prompts(digest_rows: DataFrame) -> DataFrame:
    return digest_rows.select(
        "side",
        "category_id",
        "name",
        CAT,
        summary_prompt("name", CAT, "summary_reviews_string").alias("prompt"),
        digest_chars("summary_reviews_string").alias("digest_chars"),
    )


# Jobs ------------------------------------------------------------------


def product_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(spark, data_dir)


def modal_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modal_attributes(refined_reviews(spark, data_dir))


def min_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_support(rollup(spark, data_dir)).select(CAT, "id", "count_new_id")


def category_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_products(spark, data_dir).select(
        CAT, "id", "count_new_id_by_category", "count_do_recommend_by_category"
    )


def sentiment_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_products(spark, data_dir).select(
        CAT, "id", "positive_sentiment_ratio", "negative_sentiment_ratio", "neutral_sentiment_ratio"
    )


def product_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_products(spark, data_dir).select(
        CAT, "id", "sentiment_score", "rating_score", "frequency_score", "recommendation_score",
        "total_score_1", "total_score_2",
    )


def rank_in_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return board(spark, data_dir).select(
        CAT, "id", "total_score_1", "best_rank_in_category", "worst_rank_in_category"
    )


def scoreboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return present_scoreboard(board(spark, data_dir))


def scoreboard_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return presented_positions(board(spark, data_dir)).select("position", CAT, "id", "total_score_1")


def category_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(spark, data_dir).select(CAT, "id", category_id(CAT, "id").alias("category_id"))


def best_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_products(board(spark, data_dir)).select(*SELECTED_COLUMNS)


def worst_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_products(board(spark, data_dir)).select(*SELECTED_COLUMNS)


def review_quotas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selected(spark, data_dir).select("side", CAT, "id", "quota_positive", "quota_negative")


def reviews_of_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = reviews_of_products(refined_reviews(spark, data_dir), selected(spark, data_dir))
    return tagged.select("side", "src_pos", "id", CAT, "sentiment")


def representative_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks(spark, data_dir)


def review_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_digest(selected(spark, data_dir), saved_ranking(spark, data_dir).picked_texts())


def product_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return digests(spark, data_dir)


def summary_prompt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts(digests(spark, data_dir)).select("side", "category_id", "prompt", "digest_chars")



# Reference SQL (DuckDB, input tables as views) --------------------------

_B = rsql.BOARD_CTES
_SEL = ", ".join(SELECTED_COLUMNS)

PRODUCT_ROLLUP_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, count_new_id, count_positive, count_negative, count_neutral,
  count_didPurchase, count_doRecommend, sum_numHelpful, sum_rating, name, imageURLs FROM rollup"""

MODAL_ATTRIBUTES_SQL = f"WITH {_B} SELECT predicted_product_category, id, name, imageURLs FROM modal"

MIN_SUPPORT_SQL = f"WITH {_B} SELECT predicted_product_category, id, count_new_id FROM kept"

CATEGORY_TOTALS_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, count_new_id_by_category, count_do_recommend_by_category FROM ratios"""

SENTIMENT_RATIOS_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, positive_sentiment_ratio, negative_sentiment_ratio,
  neutral_sentiment_ratio FROM ratios"""

PRODUCT_SCORES_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, sentiment_score, rating_score, frequency_score, recommendation_score,
  total_score_1, total_score_2 FROM scored"""

RANK_IN_CATEGORY_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, total_score_1, best_rank_in_category, worst_rank_in_category FROM board"""

SCOREBOARD_SQL = f"WITH {_B} SELECT {', '.join(SCOREBOARD_COLUMNS)} FROM board"

CATEGORY_ID_SQL = f"""WITH {_B}
SELECT predicted_product_category, id, predicted_product_category || '_' || id AS category_id FROM rollup"""

BEST_PRODUCTS_SQL = f"WITH {_B} SELECT {_SEL} FROM board WHERE best_rank_in_category <= 3"

WORST_PRODUCTS_SQL = f"""WITH {_B}
SELECT {_SEL} FROM board WHERE worst_rank_in_category <= 3 AND best_rank_in_category > 3"""

REVIEW_QUOTAS_SQL = f"""WITH {_B}
SELECT side, predicted_product_category, id, quota_positive, quota_negative FROM quotas"""

REVIEWS_OF_PRODUCTS_SQL = f"""WITH {_B}
SELECT q.side, r.src_pos, r.id, r.predicted_product_category, r.sentiment
FROM refined r JOIN quotas q USING (predicted_product_category, id)"""

REPRESENTATIVE_REVIEWS_SQL = f"""WITH {_B}
SELECT side, predicted_product_category, id, sentiment, CAST(pick_rank AS INTEGER) AS pick_rank,
  CAST(num_helpful AS INTEGER) AS num_helpful, src_pos FROM picks"""

REVIEW_DIGEST_SQL = f"""WITH {_B}
SELECT side, predicted_product_category, id, picked_reviews, summary_reviews_string FROM digest"""

PRODUCT_DIGESTS_SQL = f"""WITH {_B}
SELECT q.side, q.category_id, q.predicted_product_category, q.id, q.count_new_id, q.name, q.imageURLs,
  d.summary_reviews_string
FROM quotas q JOIN digest d USING (side, predicted_product_category, id)"""

SCOREBOARD_ORDER_SQL = f"""
SELECT rank() OVER (ORDER BY predicted_product_category DESC, total_score_1 DESC) AS position,
  predicted_product_category, id, total_score_1
FROM ({SCOREBOARD_SQL})"""
