"""Models trained on the full dataset.

Spark aggregates the rows into summary statistics whose size depends only on the model, and only
those are collected to the driver. Scoring is a column expression.
"""
