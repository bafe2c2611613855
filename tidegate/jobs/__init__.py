"""Parameterized job entry points that read from input paths and write result tables."""
