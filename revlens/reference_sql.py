"""Shared building blocks of the DuckDB reference SQL used to test queries.

Each query that has an exact answer carries a SQL constant beside its code,
written for DuckDB over the input tables registered as views under their
table names.  The common stages (landing table, deduplicated, clean rows) are
spelled out once here and composed into those constants.
"""

from __future__ import annotations

from revlens.functions.values import DECIMAL_PATTERN, MISSING_TOKENS, WS
from revlens.tables import RAW_REVIEW_TEXT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nullify(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def coerce_sql(col: str) -> str:
    return (
        f"CAST(CASE WHEN lower({col}) = 'true' THEN 1 WHEN lower({col}) = 'false' THEN 0 "
        f"WHEN regexp_matches({col}, '{DECIMAL_PATTERN}') "
        f"THEN coalesce(TRY_CAST(trunc(TRY_CAST({strip_sql(col)} AS DOUBLE)) AS INTEGER), 0) "
        f"ELSE 0 END AS INTEGER)"
    )


LANDING_SELECT = (
    "SELECT src_pos, src_file, "
    + ", ".join(_nullify(c) for c in RAW_REVIEW_TEXT_COLUMNS)
    + ", review_date, arrived_at FROM raw_reviews"
)

REVIEW_KEY_SQL = "id, date_added, date_updated, text, title, username"

DEDUP_SELECT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {REVIEW_KEY_SQL} ORDER BY src_file, src_pos) AS rn,
         count(*) OVER (PARTITION BY {REVIEW_KEY_SQL}) AS copies
  FROM landing) WHERE rn = 1
"""

COMPLETE_SELECT = (
    "SELECT * EXCLUDE (copies) FROM dedup "
    "WHERE text IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL"
)

NUMBERED_SELECT = (
    "SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(src_pos AS VARCHAR)), src_pos) AS new_id "
    "FROM complete"
)

CLEAN_SELECT = (
    "SELECT * REPLACE ("
    + ", ".join(f"{coerce_sql(c)} AS {c}" for c in ["rating", "do_recommend", "did_purchase", "num_helpful"])
    + "), 'Name: ' || name || ' Title: ' || title || ' Review: ' || text AS name_title_text "
    "FROM numbered WHERE name IS NOT NULL"
)

# CTE list giving landing, dedup, complete, numbered and clean (seed 42).
CLEAN_CTES = (
    f"landing AS ({LANDING_SELECT}), dedup AS ({DEDUP_SELECT}), "
    f"complete AS ({COMPLETE_SELECT}), numbered AS ({NUMBERED_SELECT}), clean AS ({CLEAN_SELECT})"
)


def top_label_sql(scores: str) -> str:
    """DuckDB expression pair (sentiment, confidence) of a score list."""
    best = (
        f"list_sort(list_filter(list_transform({scores}, lambda e, i: "
        f"{{'score': e.score, 'neg_pos': -i, 'pos': i - 1, 'label': e.label}}), "
        f"lambda x: x.score IS NOT NULL), 'DESC')[1]"
    )
    return best


SENTIMENT_CTE = f"""
sent_best AS (
  SELECT src_pos, {top_label_sql('scores')} AS b FROM sentiment_scores),
sent AS (
  SELECT src_pos,
    CASE WHEN b IS NULL THEN NULL
         WHEN lower({strip_sql('b.label')}) IN ('label_0', 'negative') THEN 'negative'
         WHEN lower({strip_sql('b.label')}) IN ('label_1', 'neutral') THEN 'neutral'
         WHEN lower({strip_sql('b.label')}) IN ('label_2', 'positive') THEN 'positive'
         ELSE (['negative', 'neutral', 'positive'])[b.pos + 1] END AS sentiment,
    b.score AS confidence
  FROM sent_best)
"""

NEAREST_CTE = """
rv AS (SELECT src_pos, CAST(vector AS DOUBLE[]) AS v FROM review_vectors),
cv AS (SELECT ordinal, category, CAST(vector AS DOUBLE[]) AS v FROM category_vectors),
sims AS (
  SELECT rv.src_pos, cv.ordinal, cv.category,
    CASE WHEN rv.v IS NULL THEN NULL
         WHEN list_sum(list_transform(rv.v, lambda x: x * x)) = 0
           OR list_sum(list_transform(cv.v, lambda x: x * x)) = 0 THEN 0.0
         ELSE list_dot_product(rv.v, cv.v)
              / (sqrt(list_sum(list_transform(rv.v, lambda x: x * x)))
                 * sqrt(list_sum(list_transform(cv.v, lambda x: x * x)))) END AS similarity
  FROM rv CROSS JOIN cv),
nearest AS (
  SELECT src_pos,
    CASE WHEN max(similarity) IS NULL THEN NULL ELSE arg_max(ordinal, (similarity, -ordinal)) END AS ordinal,
    CASE WHEN max(similarity) IS NULL THEN NULL ELSE arg_max(category, (similarity, -ordinal)) END AS category,
    max(similarity) AS similarity
  FROM sims GROUP BY src_pos)
"""

# Clean reviews with sentiment and nearest category, refined by product vote.
REFINED_CTES = f"""{CLEAN_CTES}, {SENTIMENT_CTE}, {NEAREST_CTE},
attached AS (
  SELECT clean.*, sent.sentiment, nearest.category AS predicted_product_category
  FROM clean LEFT JOIN sent USING (src_pos) LEFT JOIN nearest USING (src_pos)),
vote_pairs AS (
  SELECT id, predicted_product_category AS cat, count(*) AS votes FROM attached
  WHERE id IS NOT NULL AND predicted_product_category IS NOT NULL GROUP BY ALL),
majority AS (
  SELECT id, cat AS final_category, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY votes DESC, cat) AS rn FROM vote_pairs)
  WHERE rn = 1),
refined AS (
  SELECT attached.* REPLACE (majority.final_category AS predicted_product_category),
         majority.final_category
  FROM attached LEFT JOIN majority USING (id))"""

MODAL_CTES = """
name_counts AS (
  SELECT predicted_product_category, id, name, count(*) AS n FROM refined
  WHERE predicted_product_category IS NOT NULL AND id IS NOT NULL GROUP BY ALL),
modal_name AS (
  SELECT predicted_product_category, id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY predicted_product_category, id ORDER BY n DESC, name) AS rn
    FROM name_counts) WHERE rn = 1),
image_counts AS (
  SELECT predicted_product_category, id, image_urls, count(*) AS n FROM refined
  WHERE predicted_product_category IS NOT NULL AND id IS NOT NULL AND image_urls IS NOT NULL GROUP BY ALL),
modal_image AS (
  SELECT predicted_product_category, id, image_urls AS imageURLs FROM (
    SELECT *, row_number() OVER (PARTITION BY predicted_product_category, id ORDER BY n DESC, image_urls) AS rn
    FROM image_counts) WHERE rn = 1),
groups AS (
  SELECT DISTINCT predicted_product_category, id FROM refined
  WHERE predicted_product_category IS NOT NULL AND id IS NOT NULL),
modal AS (
  SELECT g.predicted_product_category, g.id, mn.name, mi.imageURLs
  FROM groups g LEFT JOIN modal_name mn USING (predicted_product_category, id)
  LEFT JOIN modal_image mi USING (predicted_product_category, id))"""

ROLLUP_CTES = f"""{REFINED_CTES}, {MODAL_CTES},
counts AS (
  SELECT predicted_product_category, id,
    count(*) AS count_new_id,
    count(*) FILTER (WHERE sentiment = 'positive') AS count_positive,
    count(*) FILTER (WHERE sentiment = 'negative') AS count_negative,
    count(*) FILTER (WHERE sentiment = 'neutral') AS count_neutral,
    CAST(sum(did_purchase) AS BIGINT) AS count_didPurchase,
    CAST(sum(do_recommend) AS BIGINT) AS count_doRecommend,
    CAST(sum(num_helpful) AS BIGINT) AS sum_numHelpful,
    avg(CAST(rating AS DOUBLE)) AS sum_rating
  FROM refined WHERE predicted_product_category IS NOT NULL AND id IS NOT NULL GROUP BY ALL),
rollup AS (
  SELECT counts.*, modal.name, modal.imageURLs FROM counts JOIN modal USING (predicted_product_category, id))"""

BOARD_CTES = f"""{ROLLUP_CTES},
kept AS (SELECT * FROM rollup WHERE count_new_id >= 5),
totals AS (
  SELECT predicted_product_category,
    CAST(sum(count_new_id) AS BIGINT) AS count_new_id_by_category,
    CAST(CASE WHEN sum(count_doRecommend) = 0 THEN 1 ELSE sum(count_doRecommend) END AS BIGINT)
      AS count_do_recommend_by_category
  FROM kept GROUP BY ALL),
ratios AS (
  SELECT kept.*, totals.count_new_id_by_category, totals.count_do_recommend_by_category,
    CAST(count_positive AS DOUBLE) / CAST(count_new_id AS DOUBLE) AS positive_sentiment_ratio,
    CAST(count_negative AS DOUBLE) / CAST(count_new_id AS DOUBLE) AS negative_sentiment_ratio,
    CAST(count_neutral AS DOUBLE) / CAST(count_new_id AS DOUBLE) AS neutral_sentiment_ratio
  FROM kept JOIN totals USING (predicted_product_category)),
comps AS (
  SELECT *, positive_sentiment_ratio - negative_sentiment_ratio AS sentiment_score,
    sum_rating / 5e0 AS rating_score,
    CAST(count_new_id AS DOUBLE) / CAST(count_new_id_by_category AS DOUBLE) AS frequency_score,
    CAST(count_doRecommend AS DOUBLE) / CAST(count_do_recommend_by_category AS DOUBLE) AS recommendation_score
  FROM ratios),
scored AS (
  SELECT *,
    35e-2 * sentiment_score + 35e-2 * rating_score + 15e-2 * frequency_score + 15e-2 * recommendation_score
      AS total_score_1,
    4e-1 * sentiment_score + 4e-1 * rating_score + 0e0 * frequency_score + 2e-1 * recommendation_score
      AS total_score_2
  FROM comps),
board AS (
  SELECT *,
    CAST(dense_rank() OVER (PARTITION BY predicted_product_category ORDER BY total_score_1 DESC) AS INTEGER)
      AS best_rank_in_category,
    CAST(dense_rank() OVER (PARTITION BY predicted_product_category ORDER BY total_score_1 ASC) AS INTEGER)
      AS worst_rank_in_category,
    predicted_product_category || '_' || id AS category_id
  FROM scored),
selected AS (
  SELECT 'best' AS side, * FROM board WHERE best_rank_in_category <= 3
  UNION ALL
  SELECT 'worst' AS side, * FROM board WHERE worst_rank_in_category <= 3 AND best_rank_in_category > 3),
quotas AS (
  SELECT *,
    CAST(CASE WHEN positive_sentiment_ratio + negative_sentiment_ratio > 0
      THEN floor(2e1 * (positive_sentiment_ratio / (positive_sentiment_ratio + negative_sentiment_ratio)))
      ELSE 0 END AS INTEGER) AS quota_positive,
    CAST(CASE WHEN positive_sentiment_ratio + negative_sentiment_ratio > 0
      THEN floor(2e1 * (negative_sentiment_ratio / (positive_sentiment_ratio + negative_sentiment_ratio)))
      ELSE 0 END AS INTEGER) AS quota_negative
  FROM selected),
ranked_picks AS (
  SELECT q.side, r.predicted_product_category, r.id, r.sentiment, r.num_helpful, r.src_pos,
    r.name_title_text, q.quota_positive, q.quota_negative,
    row_number() OVER (PARTITION BY q.side, r.predicted_product_category, r.id, r.sentiment
                       ORDER BY r.num_helpful DESC, r.new_id, r.src_pos) AS pick_rank
  FROM refined r JOIN quotas q USING (predicted_product_category, id)
  WHERE r.sentiment IN ('positive', 'negative')),
picks AS (
  SELECT * FROM ranked_picks
  WHERE pick_rank <= 20
    AND pick_rank <= CASE WHEN sentiment = 'positive' THEN quota_positive ELSE quota_negative END),
digest AS (
  SELECT q.side, q.predicted_product_category, q.id,
    CAST(count(p.src_pos) AS INTEGER) AS picked_reviews,
    coalesce(string_agg(p.name_title_text, ' '
      ORDER BY CASE WHEN p.sentiment = 'positive' THEN 0 ELSE 1 END, p.pick_rank), '') AS summary_reviews_string
  FROM quotas q LEFT JOIN picks p USING (side, predicted_product_category, id)
  GROUP BY ALL)"""
