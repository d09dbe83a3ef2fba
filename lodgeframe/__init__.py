"""lodgeframe: short-term rental analytics on Spark.

Raw exports of hosts, listings, reviews and a full-moon calendar are cleaned
into typed relations, aggregated into listing, host and sentiment marts, and
served as dashboard reports and data-quality checks. Every operator is a
function from DataFrames to a DataFrame built from Spark's own operators, so
Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
