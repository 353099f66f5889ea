"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and one job
of the form ``(spark, tables_dir) -> DataFrame`` that applies it to the
``documents`` table. Nothing outside this package imports it.
"""
