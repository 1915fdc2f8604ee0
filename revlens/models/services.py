"""Model services: what a model is asked, and what its answer looks like.

``Service.ask`` turns up to ``batch_size`` texts into one tuple of ``fields`` per
text.  Operators run a service over the rows of a table; see ``answers``.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.models.backends import backend_from, chunks
from revlens.tables import SCORE_ENTRY

ERROR = T.StructField("error", T.StringType())


@dataclass(frozen=True)
class Service:
    kind: str
    factory: Callable[[], object]
    ask: Callable[[object, list[str]], list[tuple]]
    fields: tuple[T.StructField, ...]
    batch_size: int = 1
    settings: tuple = ()
    # So many answers are saved at once; those in progress are lost by a stop.
    group_rows: int = 1_000

    @property
    def name(self) -> str:
        """Names the model and its settings, so that no other model's answers are taken for its own."""
        described = repr((model_name(self.factory), self.settings))
        return f"{self.kind}-{hashlib.sha1(described.encode()).hexdigest()[:16]}"


def model_name(factory: Callable[[], object]) -> str:
    """The ``model_name`` that a factory states, else its own name with what it would
    pass on: the arguments of a ``functools.partial``, the constants and captured
    values of a function."""
    stated = getattr(factory, "model_name", None)
    if stated:
        return str(stated)
    if isinstance(factory, functools.partial):
        return f"{model_name(factory.func)}{factory.args}{sorted(factory.keywords.items())}"
    own = f"{factory.__module__}.{factory.__qualname__}"
    code = getattr(factory, "__code__", None)
    captured = [cell.cell_contents for cell in getattr(factory, "__closure__", None) or ()]
    return own if code is None else f"{own}{code.co_consts}{captured}"


def sentiment_service(factory: Callable[[], object], batch_size: int = 16) -> Service:
    def ask(model: object, texts: list[str]) -> list[tuple]:
        return [([{"label": label, "score": float(score)} for label, score in row],) for row in model.score(texts)]

    return Service("sentiment", factory, ask, (T.StructField("scores", T.ArrayType(SCORE_ENTRY)),), batch_size, group_rows=100_000)


def embedding_service(factory: Callable[[], object], batch_size: int = 100) -> Service:
    def ask(model: object, texts: list[str]) -> list[tuple]:
        vectors, tokens = model.embed(texts)
        return [(np.asarray(v, dtype=np.float32).tolist(), int(t)) for v, t in zip(vectors, tokens, strict=True)]

    fields = (T.StructField("vector", T.ArrayType(T.FloatType())), T.StructField("tokens", T.LongType()))
    return Service("embedding", factory, ask, fields, batch_size, group_rows=100_000)


def chat_service(factory: Callable[[], object], system_prompt: str, needs_answer: bool = False) -> Service:
    """One question per call.  With ``needs_answer``, an empty answer is a failed call."""

    def ask(model: object, texts: list[str]) -> list[tuple]:
        replies = [model.complete(system_prompt, text) for text in texts]
        if needs_answer and not all(r.text and r.text.strip(" ,.\n") for r in replies):
            raise ValueError("the model gave an empty answer")
        return [(r.text, r.prompt_tokens, r.completion_tokens, r.total_tokens) for r in replies]

    counts = [T.StructField(name, T.LongType()) for name in ("input_tokens", "output_tokens", "total_tokens")]
    return Service("chat", factory, ask, (T.StructField("answer", T.StringType()), *counts), 1, (system_prompt,))


def summary_service(
    factory: Callable[[], object],
    max_new_tokens: int = 120,
    repetition_penalty: float = 1.15,
    no_repeat_ngram_size: int = 6,
    batch_size: int = 8,
) -> Service:
    settings = (max_new_tokens, repetition_penalty, no_repeat_ngram_size)

    def ask(model: object, texts: list[str]) -> list[tuple]:
        return [(text,) for text in model.generate(texts, *settings)]

    return Service("summary", factory, ask, (T.StructField("raw_text", T.StringType()),), batch_size, settings)


def answers(rows: DataFrame, keys: list[str], text_col: str, service: Service) -> DataFrame:
    """``keys``, the service's fields and ``error`` for every row.

    A failed call leaves the fields of its rows null and names the error; the other
    calls go on.  A null text is asked as an empty one.
    """
    fields = [*service.fields, ERROR]
    schema = T.StructType([T.StructField(k, rows.schema[k].dataType) for k in keys] + fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = backend_from(service.factory)
        for batch in batches:
            texts, out = batch[text_col].fillna("").tolist(), []
            for start, stop in chunks(len(texts), service.batch_size):
                try:
                    found = [(*answer, None) for answer in service.ask(model, texts[start:stop])]
                    if len(found) != stop - start:
                        raise RuntimeError("the model returned a different number of answers than texts")
                except Exception as failure:
                    found = [(*[None] * len(service.fields), f"{type(failure).__name__}: {failure}")] * (stop - start)
                out += found
            columns = {f.name: pd.Series([row[i] for row in out], index=batch.index, dtype=object) for i, f in enumerate(fields)}
            yield batch[keys].assign(**columns)

    return rows.select(*dict.fromkeys([*keys, text_col])).mapInPandas(run, schema)


def answers_or_fail(rows: DataFrame, keys: list[str], text_col: str, service: Service) -> DataFrame:
    """``keys`` and the service's fields; the first failed call stops the query."""
    answered = answers(rows, keys, text_col, service)
    return answered.where(F.assert_true(F.col("error").isNull(), F.col("error")).isNull()).drop("error")
