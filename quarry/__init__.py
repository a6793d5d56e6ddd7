"""quarry: Spark-native jobs for web logs, IP geolocation, word counts, order
streams, wide-column cell tables and document search.

Every job is a function from DataFrames (or a session plus a data folder) to a
DataFrame, built only from Spark SQL expressions so that Catalyst can push
filters into scans, prune columns and plan partial aggregation.
"""

__version__ = "0.1.0"
