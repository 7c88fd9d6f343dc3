"""cartlane: a Spark-native grocery-order warehouse, cube and basket-mining library.

The library turns raw order files into a star schema (one order-line fact and
time, user and product dimensions), answers cube-style reports over it, mines
frequent itemsets and association rules from baskets, and audits data quality.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
