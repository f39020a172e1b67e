"""Readers and writers for input tables, provider payloads, the feature store and the model registry."""
