"""Pipelines for the movies table, which reconciles scraped pages with the catalogue, and ratings."""
