"""Jobs that train, compare, promote and apply the price models."""
