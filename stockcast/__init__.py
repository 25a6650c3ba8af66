"""Inventory loading, demand forecasting and purchasing reports on Apache Spark."""

from stockcast.config import ForecastConfig
from stockcast.session import build_session
from stockcast.sources.warehouse import Warehouse

__all__ = ["ForecastConfig", "Warehouse", "build_session"]
