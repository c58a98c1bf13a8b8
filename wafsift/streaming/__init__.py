"""Structured Streaming implementations of the detectors and log ingestion."""
