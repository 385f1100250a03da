"""End-to-end jobs made of named steps that read, transform and publish data."""
