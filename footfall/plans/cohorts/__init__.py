"""Cohort analysis based on each user's first active date in the full history."""
