"""DataFrame-to-DataFrame operators; every one is a composition of Spark's own operators."""
