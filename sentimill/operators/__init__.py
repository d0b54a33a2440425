"""DataFrame -> DataFrame building blocks of the review engine."""
