"""Operators that prepare a text corpus for language model training.

Each takes and returns DataFrames, and ``queries`` applies them to the tables in a data directory. Unless
documented otherwise, every operator follows these conventions:

* It processes each text in full and treats null text as empty.
* It returns one row per input row, so duplicates are preserved and empty input produces empty output.
* It adds its results as columns. Other columns pass through, including nulls; an input column with the same
  name as a result column is overwritten, as with ``withColumn``.

Nothing else in the library depends on this package.
"""
