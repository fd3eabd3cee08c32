"""Data quality audits for the feed, the fact tables and the stored dashboard."""
