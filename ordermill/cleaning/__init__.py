"""Converts raw feeds to typed rows, and diagnoses and recovers rejected rows."""
