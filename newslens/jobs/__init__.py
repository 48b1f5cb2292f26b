"""Source-to-sink batch jobs. Jobs never overwrite: existing output either raises an error or marks a completed step."""
