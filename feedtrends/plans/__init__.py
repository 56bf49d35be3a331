"""Multi-step plans that combine operators and write their results."""
