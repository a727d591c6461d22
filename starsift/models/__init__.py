"""Models fitted to the data: biases, latent factors, text regressions, topics and clusters."""
