"""DataFrame -> DataFrame building blocks; they compose with ``df.transform``."""
