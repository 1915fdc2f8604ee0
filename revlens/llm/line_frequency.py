"""Quality rules for documents, with the frequency of lines across documents.

Navigation bars, licence notes and other boilerplate repeat on many documents
of a host.  Every line is normalised (lower case, single spaces) and hashed, the
distinct documents that hold it are counted per host, and lines above the limits
are removed from the texts.  A document that loses most of its words this way is rejected.

Documents with equal texts count once: publishing a page often says nothing about
its lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.tables import written
from revlens.llm.texts import add_columns, code_points, lines, mix, words

WINDOW = 8
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

# Hash of the normalised line, its words, and its number among all lines of the text.
LINE = T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.IntegerType()), T.StructField("at", T.IntegerType())])
MEASURES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("_content", T.LongType()),
        T.StructField("_lines", T.ArrayType(LINE)),
    ]
)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(column: pa.Array) -> list[pa.Array]:
    """The columns of ``MEASURES`` for whole texts."""
    w = words(column)
    n = len(column)
    per_text = lambda flags, text: np.bincount(text[flags], minlength=n)
    own = mix(np.arange(1, n + 1, dtype=np.uint64))  # tells equal keys of different texts apart
    text = w.text_of

    in_words = np.bincount(text, weights=w.end - w.start, minlength=n).astype(np.int64)
    extra_bytes = np.diff(w.offsets) - np.diff(code_points(w.data, w.offsets)[1])
    symbols = np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[w.data]), w.offsets))

    line_text, start, end = lines(w)
    line_words = np.searchsorted(w.start, end) - np.searchsorted(w.start, start)
    line_at = np.arange(len(line_text)) - np.searchsorted(line_text, line_text)
    solid = line_words > 0
    line_text, start, end = line_text[solid], start[solid], end[solid]
    exact = mix(w.span_hashes(start, end) ^ own[line_text])
    first_seen = np.zeros(len(exact), dtype=bool)
    first_seen[np.unique(exact, return_index=True)[1]] = True

    at, window = w.windows(WINDOW)
    again = at[_repeats(mix(window ^ own[text[at]]))]
    cover = np.bincount(again, minlength=len(text) + 1)[: len(text) + 1] - np.bincount(again + WINDOW, minlength=len(text) + 1)[: len(text) + 1]
    covered = np.cumsum(cover)[:-1] > 0

    content = w.span_hashes(w.offsets[:-1], w.offsets[1:])

    # Normalised lines: hashes of the lower-cased words, whatever the spacing.
    low = words(pc.utf8_lower(column.cast(pa.large_string())))
    first = np.searchsorted(w.start, start)
    size = line_words[solid]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(low.hashes * (np.arange(len(low.hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))])
    plain = np.concatenate([[np.uint64(0)], np.cumsum(low.hashes)])
    shift = first.astype(np.uint64) * np.uint64(2)
    total = plain[first + size] - plain[first]
    line = mix((sums[first + size] - sums[first] - shift * total) ^ mix(total + size.astype(np.uint64)))

    offsets = np.searchsorted(line_text, np.arange(n + 1)).astype(np.int32)
    items = pa.StructArray.from_arrays(
        [pa.array(line.view(np.int64)), pa.array(size.astype(np.int32)), pa.array(line_at[solid].astype(np.int32))], LINE.names
    )

    as_long = lambda x: pa.array(np.asarray(x, dtype=np.int64))
    return [
        as_long(w.counts),
        as_long(in_words - extra_bytes),
        as_long(symbols),
        as_long(per_text(~first_seen, line_text)),
        as_long(per_text(covered, text)),
        as_long(content.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(offsets), items),
    ]


def frequent_lines(documents: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``host, line`` of the lines held by at least ``min_documents`` distinct
    documents of the host and by at least ``min_share`` of them."""
    texts = documents.select("_host", "_content", "_lines").dropDuplicates(["_host", "_content"])
    texts = written(texts.select("_host", F.array_distinct(F.transform("_lines", lambda x: x["line"])).alias("lines")), "distinct-texts")
    counts = texts.select("_host", F.explode("lines").alias("line")).groupBy("_host", "line").agg(F.count(F.lit(1)).alias("_holders"))
    hosts = texts.groupBy("_host").agg(F.count(F.lit(1)).alias("_documents"))
    above = counts.where(F.col("_holders") >= min_documents).join(hosts, "_host")
    return above.where(F.col("_holders") >= min_share * F.col("_documents")).select("_host", "line")


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("words", T.LongType())]))
def _without_lines(texts: pd.Series, frequent: pd.Series, line: pd.Series, words: pd.Series, at: pd.Series) -> pd.DataFrame:
    """Texts without their frequent lines, and how many words these had; null texts stay."""
    left = []
    for text, hashes, own, size, place in zip(texts, frequent, line, words, at, strict=True):
        if text is None:
            left.append((None, 0))
            continue
        gone = np.isin(own, hashes)
        places = set(place[gone].tolist())
        left.append(("\n".join(x for i, x in enumerate(text.split("\n")) if i not in places), int(size[gone].sum())))
    return pd.DataFrame(left, columns=["text", "words"])


def judge_quality(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_documents: int = 20,
    min_share: float = 0.02,
    min_left: float = 0.2,
) -> DataFrame:
    """One row per row of ``documents``, with the lines above the limits removed from
    its text, and with the measures of the whole text and a verdict.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_boilerplate_words`` (words in removed lines),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated windows) and ``kept``: false if
    ``base_failed`` or if less than ``min_left`` of the words remain.

    A null text has no words and fails.  Rows without a host form one host.
    Repeated rows are judged alike.  An empty table gives an empty result.
    Columns that have the name of an added one are replaced.
    """
    hosted = documents.withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit("")))
    measured = written(add_columns(hosted, text, MEASURES, measure), "measured-documents")
    frequent = frequent_lines(measured, min_documents, min_share)
    by_host = written(frequent.groupBy("_host").agg(F.collect_list("line").alias("_frequent")), "frequent-lines")
    found = measured.join(by_host, "_host", "left").withColumn("_frequent", F.array_intersect("_lines.line", "_frequent"))
    # Only texts that lose lines are sent to be cut.
    cut = [F.when(F.size("_frequent") > 0, F.col(c)) for c in (text, "_frequent", "_lines.line", "_lines.words", "_lines.at")]
    found = found.withColumn("_left", _without_lines(*cut))
    n_removed = F.col("_left.words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        found.withColumn("n_boilerplate_words", n_removed)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - n_removed >= min_left * F.col("n_words")))
        .withColumn(text, F.coalesce("_left.text", text))
        .drop("_host", "_content", "_lines", "_frequent", "_left")
    )
