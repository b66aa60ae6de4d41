"""Recommenders: matrix factorization, neighborhood methods, baselines and their evaluation."""
