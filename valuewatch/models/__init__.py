"""Price models: feature encoding, training, evaluation, explainability and the run registry."""
