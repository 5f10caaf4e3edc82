"""DataFrame operators: each takes input frames and returns a frame."""
