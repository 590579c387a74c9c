"""Operators that turn raw documents and web pages into training data for language models.

    quality          filter low-quality documents, with a certified bound on false rejections
    sharding         assign rows to shards that support incremental appends
    near_duplicates  group near-duplicate documents by word shingle similarity
    language         detect a text's language from its bytes
    secret_scan      detect keys, tokens and passwords
    personal_data    detect addresses, numbers and other personally identifiable information (PII)
    bpe              encode texts to token ids and decode them
    line_dedup       remove lines that are near-duplicates of an earlier line
    html_text        extract the main content of a web page
    decontamination  detect and remove benchmark passages

Unless documented otherwise, an operator returns one row per input row with its output columns added, so
empty input gives empty output. An output column replaces an input column of the same name; no other
column names are reserved. Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
