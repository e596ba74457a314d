"""Prediction, segmentation and ranking models trained on the hospital's historical data."""
