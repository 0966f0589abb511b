"""The end-to-end daily report pipeline."""
