"""Column-level expressions: hashed weights, hashing, sequences, crosses and heads."""
