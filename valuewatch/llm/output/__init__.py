"""Document tokenization and token id storage for model training."""
