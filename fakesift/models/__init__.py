"""Distributed training, persistence and batch inference for classifiers and encoders."""
