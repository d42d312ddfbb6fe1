"""Persistable ``pyspark.ml`` feature stages, fitted on training data and applied to any batch."""
