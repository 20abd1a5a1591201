"""Operators that prepare text corpora, pages, conversations and embeddings for
training language models. Each module holds one operator and the job that
applies it to a folder of Parquet tables."""
