"""Training-data operators: tokenising, sharding, de-duplication, scoring and mixing of documents."""
