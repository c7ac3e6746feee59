"""Explainability for trained models: Shapley values, permutation sensitivity and dependence curves."""
