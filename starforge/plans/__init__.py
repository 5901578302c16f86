"""The models and reports built from the feeds, and the end-to-end jobs."""
