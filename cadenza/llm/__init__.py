"""Preparation of training text for language models: filters, de-duplication, sharding, packing and archives."""
