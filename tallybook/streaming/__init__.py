"""Results kept current by Structured Streaming as rows keep landing."""
