"""Model backends and the batch inference operators that run them."""
