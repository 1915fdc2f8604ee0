"""Classification metrics, cluster quality, projection and clustering."""
