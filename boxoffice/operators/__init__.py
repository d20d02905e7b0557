"""DataFrame-to-DataFrame building blocks; every one is lazy and collects nothing."""
