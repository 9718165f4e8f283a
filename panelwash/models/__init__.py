"""Statistical models for imputing missing values and analysing the data.

Spark aggregates the rows into fixed-size sums, NumPy solves the resulting small system, and Spark applies the result.
"""
