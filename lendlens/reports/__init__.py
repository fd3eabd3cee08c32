"""Lending reports that aggregate all rows of both fact tables, without deduplication."""
