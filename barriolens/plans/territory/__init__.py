"""Prices, supply and sentiment by neighbourhood and municipality."""
