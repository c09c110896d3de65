"""Composite jobs: cleaning, the star schema, quality checks, measures and reports."""
