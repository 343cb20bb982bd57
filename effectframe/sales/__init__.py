"""Domain logic for the game sales analysis: cleaning rules, report tables and models.

These modules provide DataFrame transformations built on the generic operators and models.
"""
