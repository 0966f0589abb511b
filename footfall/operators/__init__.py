"""Metrics implemented as lazy DataFrame transformations.

``activity`` is always the output of :func:`footfall.sources.activity.combine_activity`. ``as_of`` is the
date treated as today; its rows are excluded because the day is incomplete.

The data can be heavily skewed towards one user, post or channel. Each operator therefore pre-aggregates before
shuffling, and uses window functions only on partitions bounded by the calendar or a fixed set of categories.
"""
