"""Text column builders for review, product and summary strings.

All are native expressions (``regexp_replace``, ``concat``, array lambdas), so
they run inside whole-stage code generation and never leave the JVM.
``strip`` removes Unicode white space, unlike Spark's ``trim``, which removes
only the space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.values import WHITE_SPACE, WS

# Brand and filler substrings deleted from product names before clustering,
# in the order they are deleted.
PRODUCT_NAME_STOP_SUBSTRINGS = [
    "amazon",
    "fire",
    "kindle",
    "echo",
    "new",
    "all",
    "thgeneration",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def name_title_text(name: Column | str, title: Column | str, text: Column | str) -> Column:
    """``Name: {name} Title: {title} Review: {text}``, values used as stored."""
    return F.concat(
        F.lit("Name: "), _c(name), F.lit(" Title: "), _c(title), F.lit(" Review: "), _c(text)
    )


def sentiment_input(title: Column | str, text: Column | str, max_len: int = 1000) -> Column:
    """Title, a space and text; stripped, then cut to ``max_len`` code points."""
    joined = F.concat_ws(" ", _c(title), _c(text))
    return F.substring(strip(joined), 1, max_len)


def merge_title_text(title: Column | str, text: Column | str) -> Column:
    """``{title}. {text}`` from the stripped parts, or whichever is non-empty."""
    t = F.nullif(strip(F.coalesce(_c(title), F.lit(""))), F.lit(""))
    x = F.nullif(strip(F.coalesce(_c(text), F.lit(""))), F.lit(""))
    return F.concat_ws(". ", t, x)


def clean_text(col: Column | str) -> Column:
    """Lower-case; symbols other than ``'.,!?-`` to spaces; collapse white space."""
    low = F.lower(_c(col))
    kept = F.regexp_replace(low, rf"[^\p{{L}}\p{{N}}_{WS}'.,!?-]", " ")
    collapsed = F.regexp_replace(kept, rf"[{WS}]+", " ")
    return strip(collapsed)


def product_text(name: Column | str, keys: Column | str) -> Column:
    """``{name}. {keys}`` from the stripped parts, or the name alone."""
    n = strip(F.coalesce(_c(name), F.lit("")))
    k = strip(F.coalesce(_c(keys), F.lit("")))
    return F.when(k != "", F.concat(n, F.lit(". "), k)).otherwise(n)


def clean_product_name(
    name: Column | str, stop_substrings: list[str] | None = None
) -> Column:
    """Lower-case, keep ``[a-z0-9 ]``, collapse spaces, then delete the stop
    substrings one after another (substring deletion, not whole words)."""
    stops = PRODUCT_NAME_STOP_SUBSTRINGS if stop_substrings is None else stop_substrings
    s = F.regexp_replace(F.lower(_c(name)), "[^a-z0-9 ]", " ")
    s = F.btrim(F.regexp_replace(s, " +", " "), F.lit(" "))
    for word in stops:
        s = F.replace(s, F.lit(word), F.lit(""))
    return F.btrim(s, F.lit(" "))


def clean_product_text(product_clean: Column | str, keys: Column | str) -> Column:
    """``{product_clean} {keys}``, stripped."""
    return strip(F.concat(_c(product_clean), F.lit(" "), F.coalesce(_c(keys), F.lit(""))))


def category_id(category: Column | str, product_id: Column | str) -> Column:
    """``{category}_{id}``; null if either part is null."""
    return F.concat(_c(category), F.lit("_"), _c(product_id))


def parse_list(col: Column | str) -> Column:
    """Comma-separated answer to an ordered array of distinct stripped items."""
    parts = F.transform(F.split(_c(col), ","), lambda p: strip(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def clean_summary(col: Column | str) -> Column:
    """Remove markup tags, a stray leading ``x.``, ``. ,`` and line-feed runs."""
    s = F.regexp_replace(_c(col), "<[^>]+>", "")
    s = F.regexp_replace(s, rf"^[A-Za-z]\.[{WS}]*", "")
    s = F.regexp_replace(s, rf"\.[{WS}]*,", ".")
    s = F.regexp_replace(s, "\n+", " ")
    return strip(s)


# The default summary prompt.  Placeholders: name, category, digest.
SUMMARY_SYSTEM_PROMPT = (
    "You write short, factual product summaries from customer reviews. "
    "Stay neutral and use only what the reviews say."
)
SUMMARY_USER_TEMPLATE = (
    "Product: %s\nCategory: %s\nReviews: %s\n\n"
    "Write one neutral paragraph of at most 50 words that names both what "
    "reviewers like and what they dislike. No bullet points, and no praise "
    "that the reviews do not contain."
)


def summary_prompt(
    name: Column | str,
    category: Column | str,
    digest: Column | str,
    max_digest_chars: int = 3500,
    system_prompt: str = SUMMARY_SYSTEM_PROMPT,
    user_template: str = SUMMARY_USER_TEMPLATE,
) -> Column:
    """System and user parts of the summary prompt, with the digest cut to
    ``max_digest_chars`` code points."""
    cut = F.substring(F.coalesce(_c(digest), F.lit("")), 1, max_digest_chars)
    user = F.format_string(
        user_template,
        F.coalesce(_c(name), F.lit("")),
        F.coalesce(_c(category), F.lit("")),
        cut,
    )
    return F.concat(F.lit("<system>\n" + system_prompt + "\n</system>\n<user>\n"), user, F.lit("\n</user>"))


def digest_chars(digest: Column | str, max_digest_chars: int = 3500) -> Column:
    return F.least(F.char_length(F.coalesce(_c(digest), F.lit(""))), F.lit(max_digest_chars)).cast("int")
