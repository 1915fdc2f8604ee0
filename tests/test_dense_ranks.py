"""Bucketed dense ranks against pandas on random scores with many ties."""

from __future__ import annotations

import numpy as np
import pandas as pd

from revlens.operators.ranking import dense_ranks


def test_dense_ranks_match_pandas(spark):
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["a", "b", "c"], n),
            "k": np.arange(n),
            "s": np.round(rng.normal(size=n), 2),
        }
    )
    out = dense_ranks(spark.createDataFrame(pdf), "g", "s", "best", "worst", score_buckets=16).toPandas()
    want = pdf.assign(
        best=pdf.groupby("g")["s"].rank(method="dense", ascending=False).astype(int),
        worst=pdf.groupby("g")["s"].rank(method="dense", ascending=True).astype(int),
    )
    merged = out.merge(want, on=["g", "k", "s"], suffixes=("", "_want"))
    assert len(merged) == n
    assert (merged["best"] == merged["best_want"]).all()
    assert (merged["worst"] == merged["worst_want"]).all()
