"""Trainable components: encoders, risk models, calibration and text models."""
