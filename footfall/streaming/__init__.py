"""Tables updated incrementally by Structured Streaming as log rows arrive."""
