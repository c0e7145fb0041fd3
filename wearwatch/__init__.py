"""wearwatch: bearing-vibration anomaly analytics on Spark.

The package validates sensor readings and their anomaly labels, builds point-in-time
features per bearing, trains and gates a boosted-tree risk model, reports recall among the
riskiest readings, and scores JSON requests in batch or as a stream. Everything is written
with DataFrames, window functions, MLlib and Structured Streaming so that work is spread
over the cluster by Spark.

Layout:
    sources    reading and writing tables, dataset versions, the model registry
    functions  column expressions (parsing, scores, verdicts)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over a folder of tables
    streaming  continuous versions of the scoring and feature jobs
"""

__version__ = "0.1.0"
