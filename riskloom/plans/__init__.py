"""Jobs: each reads the service's tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` so it can be pointed at any copy of the
tables; the operators it chains live in ``riskloom.operators``.
"""
