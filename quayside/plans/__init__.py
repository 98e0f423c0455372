"""Jobs: each function reads the input tables under ``base_dir`` and returns a DataFrame.

The functions take ``(spark, base_dir)`` so that a scheduler can run any of
them against a folder of Parquet tables named after the input streams.
"""
