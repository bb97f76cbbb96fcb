"""Jobs that ingest and validate the registry's trades and prepare them for training."""
