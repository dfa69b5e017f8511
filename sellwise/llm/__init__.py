"""Preparation of text corpora for language-model training, as Spark jobs.

Deduplication (exact, near and by passage), quality rules, tokenization, packing,
sharding and chat formatting. Each module holds one operator over DataFrames and a
query function of (spark, folder) that applies it to the tables of a folder.
"""
