"""Transformations of readings.

Operators on raw or merged readings take a DataFrame. Per-series operators take the ``OrderedGroups``
returned by ``series.merge_into_series`` or ``series.as_series``, so that they share a single shuffle.
"""
