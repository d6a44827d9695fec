"""Streaming operators and the runner that drives a query over all available input."""
