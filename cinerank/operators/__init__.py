"""Catalog ETL, text-feature, ranking, search and recommendation operators."""
