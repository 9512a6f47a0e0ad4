"""Structured Streaming jobs that keep the reports current as data arrives."""
