"""Two-component principal projection of vectors, for category plots.

The covariance is computed by MLlib's distributed PCA fit on mean-centred
vectors; the projection itself is a native dot product with the two
components, written into the plan as literal arrays (dimension x 2 numbers).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.vectors import dot


def _literal_array(values) -> F.Column:
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")")


def principal_components(vectors: DataFrame, vec: str = "vec", k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """``(mean, components)``: the mean vector and a (dim, k) matrix of unit
    components, each signed so its largest-magnitude entry is positive."""
    feats = vectors.select(array_to_vector(F.col(vec)).alias("features"))
    scaler = StandardScaler(inputCol="features", outputCol="centred", withMean=True, withStd=False).fit(feats)
    centred = scaler.transform(feats)
    model = PCA(k=k, inputCol="centred", outputCol="pcs").fit(centred)
    comps = np.array(model.pc.toArray(), dtype=float, copy=True)
    for j in range(comps.shape[1]):
        col = comps[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            comps[:, j] = -col
    return scaler.mean.toArray(), comps


def pca_projection(vectors: DataFrame, vec: str = "vec", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``pc1`` and ``pc2`` of the centred vectors."""
    mean, comps = principal_components(vectors, vec, 2)
    centred = F.zip_with(F.col(vec), _literal_array(mean), lambda x, m: x.cast("double") - m)
    cols = keep or []
    staged = vectors.select(*cols, centred.alias("__c"))
    return staged.select(
        *cols,
        dot("__c", _literal_array(comps[:, 0])).alias("pc1"),
        dot("__c", _literal_array(comps[:, 1])).alias("pc2"),
    )

