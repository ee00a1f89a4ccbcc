"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Vectorized helpers in
:mod:`cabflow.llm.words` do the per-text work inside Spark's Arrow batches;
Spark partitions, shuffles and aggregates around them.
"""
