"""adfunnel: advertising-funnel analytics on Apache Spark.

Validates and deduplicates impression, click, signup and activation events, rolls
them up per campaign and channel into hourly and daily counts, spend and rates,
serves trailing-window funnels and dashboard figures, and raises alerts when the
click-through rate falls against its recent baseline.  Every job is a DataFrame
transformation, so the same code runs in batch and inside Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
