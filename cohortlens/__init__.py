"""Early-warning learning analytics on Apache Spark.

Processes enrollment records, click logs, assessment results and learner comments to produce risk
scores, explanations and reporting tables for advisors and dashboards.
"""

__version__ = "0.1.0"
