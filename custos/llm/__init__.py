"""Training-data operators: filtering, deduplication, mixing, sharding, tokens and chat packing."""
