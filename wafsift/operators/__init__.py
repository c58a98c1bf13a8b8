"""Reusable DataFrame transformations for the detectors."""
