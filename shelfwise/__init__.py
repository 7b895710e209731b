"""shelfwise: book-rating analytics on Spark.

Builds a searchable book catalog (mean rating rounded to two places, rating count and the
current metadata of every rated book) from rating and metadata tables, answers searches by
year, author text and rating bounds one at a time or a whole request log in one job, ingests
landed JSON Lines files, and reports on data quality, requests and rating activity.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
