"""Training, storage, scoring and explanation for the random forest and autoencoder models."""
