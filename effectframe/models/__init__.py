"""Regularised additive effects models.

A model predicts the target mean plus one effect per factor. Factors are fitted sequentially in a
single pass: a level's effect is the sum of its residuals after the mean and the earlier factors,
divided by its row count plus a penalty. Null is treated as a regular level, and unseen levels
have zero effect.

``tally`` computes sufficient statistics in one scan, ``solver`` fits and scores any number of models from them,
``tuning`` selects their penalties, and ``effects`` wraps a fitted model for prediction and persistence.
"""
