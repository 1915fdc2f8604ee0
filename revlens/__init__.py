"""revlens: product-review analytics as Spark DataFrame transformations.

The package cleans and deduplicates raw review records, labels their
sentiment, assigns product categories, ranks products inside each category,
selects their most helpful reviews, summarizes them and evaluates the
results.  Every operator is a ``DataFrame -> DataFrame`` function (or a
``Column`` builder) meant to be chained with ``DataFrame.transform``; model
calls go through pluggable backends with deterministic offline defaults.

Subpackages
-----------
functions   column expressions (text, vectors, labels, flags)
sources     table loading, ingest, CSV / JSON / Parquet stages
operators   relational operators (dedup, numbering, joins, ranking, digests)
models      model-backed batch inference operators and their backends
evaluation  classification metrics, cluster quality, PCA, k-means
plans       end-to-end jobs over a folder of input tables
streaming   Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
