"""tessera: Spark-native jobs for click logs, text corpora, record validation,
JSON people records, wide-column cell tables and topic message streams.

Every job is a function from DataFrames to a DataFrame, so the same logic runs
on a batch table, on a micro-batch of a stream, or on a text file.
"""

__version__ = "0.1.0"
