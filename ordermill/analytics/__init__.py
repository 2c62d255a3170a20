"""Reports on the curated tables.

Unless stated otherwise, revenue includes orders of every status (including cancelled and refunded)
and is summed across currencies without conversion. Filter the orders first to change this.
"""
