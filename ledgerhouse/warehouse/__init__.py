"""The star schema and the jobs that build and maintain it."""
