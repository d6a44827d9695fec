"""Relational building blocks: words, lookups, people and salary records, user functions."""
