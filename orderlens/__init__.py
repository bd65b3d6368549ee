"""orderlens: customer analytics on Spark.

Cleans, validates and profiles marketplace order tables, scores every
customer on recency, frequency and monetary value with exact tie-preserving
quintiles, assigns behavioural segments and analyses revenue, category mix,
geography, cohorts, repurchase and delivery delays, in batch and streaming.
"""

__version__ = "0.1.0"
