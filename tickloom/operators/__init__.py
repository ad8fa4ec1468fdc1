"""Transformations from DataFrame to DataFrame, of which the jobs are composed."""
