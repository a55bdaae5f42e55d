"""Training, evaluation and serving of delivery time models."""
