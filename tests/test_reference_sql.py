"""Each query with an exact answer against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from revlens.plans import enrich, evaluation, prepare, ranking, texts
from tests.compare import assert_same

CASES = [
    (prepare.ingest_review_files_job, prepare.INGEST_REVIEW_FILES_SQL),
    (prepare.dedup_reviews_job, prepare.DEDUP_REVIEWS_SQL),
    (prepare.drop_incomplete_job, prepare.DROP_INCOMPLETE_SQL),
    (prepare.drop_unnamed_job, prepare.DROP_UNNAMED_SQL),
    (prepare.coerce_flags_job, prepare.COERCE_FLAGS_SQL),
    (prepare.shuffle_and_number_job, prepare.SHUFFLE_AND_NUMBER_SQL),
    (prepare.prepare_reviews_job, prepare.PREPARE_REVIEWS_SQL),
    (prepare.name_title_text_job, prepare.NAME_TITLE_TEXT_SQL),
    (prepare.rejected_reviews_job, prepare.REJECTED_REVIEWS_SQL),
    (enrich.top_label_job, enrich.TOP_LABEL_SQL),
    (enrich.cosine_similarity_job, enrich.COSINE_SIMILARITY_SQL),
    (enrich.nearest_category_job, enrich.NEAREST_CATEGORY_SQL),
    (enrich.attach_predictions_job, enrich.ATTACH_PREDICTIONS_SQL),
    (enrich.majority_category_job, enrich.MAJORITY_CATEGORY_SQL),
    (enrich.refine_categories_job, enrich.REFINE_CATEGORIES_SQL),
    (ranking.product_rollup_job, ranking.PRODUCT_ROLLUP_SQL),
    (ranking.modal_attributes_job, ranking.MODAL_ATTRIBUTES_SQL),
    (ranking.min_support_job, ranking.MIN_SUPPORT_SQL),
    (ranking.category_totals_job, ranking.CATEGORY_TOTALS_SQL),
    (ranking.sentiment_ratios_job, ranking.SENTIMENT_RATIOS_SQL),
    (ranking.product_scores_job, ranking.PRODUCT_SCORES_SQL),
    (ranking.rank_in_category_job, ranking.RANK_IN_CATEGORY_SQL),
    (ranking.scoreboard_job, ranking.SCOREBOARD_SQL),
    (ranking.scoreboard_order_job, ranking.SCOREBOARD_ORDER_SQL),
    (ranking.category_id_job, ranking.CATEGORY_ID_SQL),
    (ranking.best_products_job, ranking.BEST_PRODUCTS_SQL),
    (ranking.worst_products_job, ranking.WORST_PRODUCTS_SQL),
    (ranking.review_quotas_job, ranking.REVIEW_QUOTAS_SQL),
    (ranking.reviews_of_products_job, ranking.REVIEWS_OF_PRODUCTS_SQL),
    (ranking.representative_reviews_job, ranking.REPRESENTATIVE_REVIEWS_SQL),
    (ranking.review_digest_job, ranking.REVIEW_DIGEST_SQL),
    (ranking.product_digests_job, ranking.PRODUCT_DIGESTS_SQL),
    (texts.sentiment_input_job, texts.SENTIMENT_INPUT_SQL),
    (texts.merge_title_text_job, texts.MERGE_TITLE_TEXT_SQL),
    (texts.clean_text_job, texts.CLEAN_TEXT_SQL),
    (texts.drop_empty_text_job, texts.DROP_EMPTY_TEXT_SQL),
    (texts.dedup_by_text_job, texts.DEDUP_BY_TEXT_SQL),
    (texts.product_text_job, texts.PRODUCT_TEXT_SQL),
    (texts.clean_product_name_job, texts.CLEAN_PRODUCT_NAME_SQL),
    (texts.rating_to_sentiment_job, texts.RATING_TO_SENTIMENT_SQL),
    (texts.null_profile_job, texts.NULL_PROFILE_SQL),
    (texts.value_counts_job, texts.VALUE_COUNTS_SQL),
    (texts.sample_rows_job, texts.SAMPLE_ROWS_SQL),
    (texts.cluster_keywords_job, texts.CLUSTER_KEYWORDS_SQL),
    (texts.cluster_examples_job, texts.CLUSTER_EXAMPLES_SQL),
    (texts.category_codes_job, texts.CATEGORY_CODES_SQL),
    (texts.usage_ledger_job, texts.USAGE_LEDGER_SQL),
    (texts.parse_category_list_job, texts.PARSE_CATEGORY_LIST_SQL),
    (texts.clean_summary_job, texts.CLEAN_SUMMARY_SQL),
    (evaluation.sentiment_accuracy_job, evaluation.SENTIMENT_ACCURACY_SQL),
    (evaluation.sentiment_macro_metrics_job, evaluation.SENTIMENT_MACRO_METRICS_SQL),
    (evaluation.sentiment_weighted_metrics_job, evaluation.SENTIMENT_WEIGHTED_METRICS_SQL),
    (evaluation.classification_report_job, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.confusion_counts_job, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.evaluate_sentiment_job, evaluation.EVALUATE_SENTIMENT_SQL),
    (evaluation.calinski_harabasz_job, evaluation.CALINSKI_HARABASZ_SQL),
    (evaluation.davies_bouldin_job, evaluation.DAVIES_BOULDIN_SQL),
    (evaluation.silhouette_job, evaluation.SILHOUETTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
