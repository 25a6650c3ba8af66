"""Forecasting models beyond a linear trend: per-item models and global models shared across items."""
