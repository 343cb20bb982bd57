"""Shared operator utilities: temporary tables, skew-resistant joins and sums, and array representations of text."""
