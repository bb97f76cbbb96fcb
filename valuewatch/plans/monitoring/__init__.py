"""Jobs that monitor the production model: traffic, drift, accuracy, reports and retraining decisions."""
