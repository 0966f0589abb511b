"""Audience growth and transitions across weeks, services and channels."""
