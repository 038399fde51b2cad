"""Operators for preparing language-model training data.

Each module holds one operator with a DataFrame interface, and a job of ``(spark, folder)`` that
applies it to a whole table of ``folder``. ``features`` and ``folds`` hold what several share.
"""
