"""Readers, loaders, merges and writers for the treasury tables."""
