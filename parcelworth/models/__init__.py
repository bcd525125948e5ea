"""Distributed training and scoring of price models with Tweedie loss."""
