"""Tables kept up to date by Structured Streaming as new files land in the warehouse."""
