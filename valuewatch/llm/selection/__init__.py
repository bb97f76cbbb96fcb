"""Training data selection and per-document sampling rates."""
