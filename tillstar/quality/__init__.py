"""Data quality checks: completeness, key integrity, and row count and revenue reconciliation."""


class DataQualityError(Exception):
    """Raised when a check that the caller asked to enforce fails."""
