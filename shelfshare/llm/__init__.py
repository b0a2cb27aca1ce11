"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames with ``doc_id`` and ``text`` columns and
returns a DataFrame.  Spark reads, partitions and shuffles the rows; inside
tasks the text is handled as whole Arrow columns with numpy, never row by row
where the work grows with the text.
"""
