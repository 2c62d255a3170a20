"""Cleans, validates, loads and analyses a shop's customer, order and order-item feeds on Spark."""

__version__ = "0.1.0"
