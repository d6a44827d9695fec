"""Operators for preparing language-model training corpora, run as Spark jobs."""
