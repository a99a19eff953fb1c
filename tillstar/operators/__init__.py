"""Relational operators that Spark lacks, with exact results regardless of key skew."""
