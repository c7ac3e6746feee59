"""Unsupervised customer segmentation, cluster quality metrics and principal component analysis."""
