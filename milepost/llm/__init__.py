"""Operators for preparing text corpora at scale.

Nothing else in the library imports this package; it can be left out of an
installation.  Each module holds one operator with a DataFrame interface and
one job function of ``(spark, tables_dir)`` that applies it to a whole table.
"""
