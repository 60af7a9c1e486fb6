"""Prediction, segmentation, recommendation and risk models, with feature engineering and training on Spark."""
