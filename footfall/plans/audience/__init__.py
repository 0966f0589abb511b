"""Audience size and usage of the feed and messenger services."""
