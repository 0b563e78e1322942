"""Training, storage and inference for models that predict log views."""
