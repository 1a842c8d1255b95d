"""Training, persistence and inference for the zone map and demand models."""
