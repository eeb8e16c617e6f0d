"""Operators that prepare text for training language models: deduplication,
decontamination, quality and toxicity scores, personal data, token counts, shuffling into
shards, packing into sequences, and archive conversion. Each module holds one operator on
DataFrames and the query that applies it to the tables of a folder."""
