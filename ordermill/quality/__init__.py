"""Constraint checks, profiles and audits of the feeds and the curated tables."""
