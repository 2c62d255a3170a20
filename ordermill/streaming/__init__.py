"""Structured Streaming jobs that incrementally update warehouse tables as feed deliveries arrive.

These jobs accept arbitrarily late data, so their state grows with the shop's history. State is kept
in bucketed warehouse tables instead of the state store. Each micro-batch joins against those tables
without shuffling them and writes only the changed rows. Deliveries must arrive complete and in
chronological order; several may arrive at once.
"""
