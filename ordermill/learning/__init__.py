"""Models trained on the order history. Predictive models use the latest days as a holdout set."""
