"""Gradient-boosted trees for a rare binary outcome: fitting, tuning, scoring and attribution.

MLlib's `GBTClassifier` is not suitable here. It rejects null features and uses only first-order
gradients, so it has no equivalent of `min_child_weight` or `gamma`, two of the hyperparameters
being tuned. This package implements the second-order method of Chen and Guestrin (KDD 2016).
"""
