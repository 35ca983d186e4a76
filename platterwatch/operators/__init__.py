"""DataFrame-to-DataFrame transforms, shared by the batch and the streaming jobs."""
