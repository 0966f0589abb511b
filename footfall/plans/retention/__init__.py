"""Cohort retention for the daily report."""
