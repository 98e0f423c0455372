"""quayside: stream-analytics operators for Spark DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function that works on a batch
table and, where the semantics allow, on a Structured Streaming DataFrame.
Jobs in :mod:`quayside.plans` wire the operators to the input tables.
"""

__version__ = "0.1.0"
