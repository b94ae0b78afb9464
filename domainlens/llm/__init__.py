"""Training-corpus operators: near-duplicate groups, quality, language, secrets, packing, mixing and token output."""
