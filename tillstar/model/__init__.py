"""Warehouse data model: pure DataFrame transforms from staged text to dimensions and facts."""
