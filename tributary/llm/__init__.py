"""Jobs that turn a raw text corpus into training data for language models.

Each module holds one operator over a DataFrame and a ``*_job(spark, tables_dir)`` function that
applies it to a whole table: language identification, toxicity scoring, near-duplicate joining,
source mixing, byte-level BPE, chat formatting, document fingerprints, URL filtering, license
scanning and exact vector search.
"""
