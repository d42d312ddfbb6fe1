"""DataFrame transformations. They write nothing to storage except checkpoints."""
