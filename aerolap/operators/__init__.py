"""DataFrame to DataFrame building blocks, composed with ``DataFrame.transform``."""
