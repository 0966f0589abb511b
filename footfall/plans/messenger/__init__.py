"""Conversation metrics and message graph analysis."""
