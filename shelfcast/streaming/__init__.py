"""Structured Streaming jobs over sales lines and backtest predictions."""
