"""Readers for the landing zone, raw API responses, HTTP requests and the cursor log."""
