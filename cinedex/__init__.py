"""cinedex: a Spark-native film and series catalogue with content-based recommendations.

The package turns landed listing pages and two catalogue files into one cleaned
catalogue, encodes item summaries (TF-IDF, truncated SVD), finds each item's nearest
neighbours and publishes the results as search documents.  Every step is a
``DataFrame -> DataFrame`` function or a column expression; the caller owns the
``SparkSession`` and every path.

Sub-packages:

* ``functions``  column expressions (number and duration parsing, label maps, tokens)
* ``operators``  table operators (cleaning, dedupe, unions, TF-IDF, SVD, top-k, HTML, search)
* ``sources``    readers and writers (CSV, Parquet, JSON Lines, bulk NDJSON, file listings)
* ``plans``      end-to-end jobs (catalogue, features, recommendations, harvest, publish)
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
