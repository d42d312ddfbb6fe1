"""Raw file readers and shared table storage accessible to all executors."""
