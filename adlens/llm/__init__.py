"""Preparation of training text: filtering, de-duplication, mixing, scoring and sharding of documents."""
