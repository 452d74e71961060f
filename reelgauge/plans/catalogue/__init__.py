"""Pipelines for the film catalogue, a CSV export in which every field is a string."""
