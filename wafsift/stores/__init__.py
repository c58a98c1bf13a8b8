"""Tables that are updated incrementally by both batch and streaming jobs."""
