"""DataFrame building blocks and learned stages."""
