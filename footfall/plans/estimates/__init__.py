"""Sketches, sampling and confidence intervals."""
