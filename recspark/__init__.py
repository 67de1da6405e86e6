"""recspark: a recommendation-analytics library on Spark DataFrames.

Raw store feeds (ownership snapshots, player profiles, app details, catalogue
lines, reviews, purchase/play exports, request logs and published model
outputs) go through bronze/silver/gold layers, retrievers, rankers, metrics
and batch forms of the serving queries, all as Spark jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
