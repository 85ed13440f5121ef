"""DataFrame -> DataFrame building blocks, composed with ``DataFrame.transform``."""
