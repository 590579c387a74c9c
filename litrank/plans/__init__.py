"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

`corpus_dir` is the path to a stored corpus. Read-only jobs use it instead of building a corpus from
the inputs. Jobs that write store their tables there, or in the shared scratch directory if it is not set.
"""
