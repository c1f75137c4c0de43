"""Composed jobs: full rebuild, serving queries, analyses and the table store."""
