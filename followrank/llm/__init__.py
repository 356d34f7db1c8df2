"""Preparing documents as language-model training data, on Spark.

Each module holds one operator and a function of ``(spark, tables_dir)`` that
applies it to the ``documents`` (or ``conversations``) table of a folder. The
rest of the library does not import this package.
"""
