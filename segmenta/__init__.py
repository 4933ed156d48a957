"""Customer segmentation and retention analytics on Spark.

The package joins contract, support-ticket and cancellation tables into one
customer view, checks data quality, derives and encodes categorical features,
clusters customers with a distributed k-modes, scores them into personas and
churn-risk levels in batch or on a stream, and reports on segment profiles,
cluster quality and drift.  Every operator is a function from DataFrame to
DataFrame; only model-sized data (centroids, dictionaries, scalars) ever
reaches the Spark driver.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"

__all__ = ["DEFAULT_AS_OF"]
