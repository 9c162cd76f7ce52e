"""leadpulse: Spark-native lead scoring, call-queue ranking and lead analytics.

Raw, duplicate-bearing lead records become a ranked call list: newest-write
deduplication, population-referenced features, temporal splits, calibrated
MLlib propensity models, incremental scoring, and a read-time queue that
decays odds past the model's age support and ranks leads by expected value.
Around that core sit ranking metrics, dashboard analytics, model
interpretation, k-means segments and statistical profiling / drift jobs.
"""

__version__ = "0.1.0"
