"""newsloom: a Spark-native engine for collecting and analysing news articles.

Sites are configuration rows; sitemaps, article pages, translations and published
daily tables are DataFrames. Every step is a DataFrame or Structured Streaming
operator that runs on executors, so one plan serves any number of sites and days.
"""

__version__ = "0.1.0"
