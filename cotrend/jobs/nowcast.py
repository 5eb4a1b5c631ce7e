"""Backtest the case nowcast and report its errors."""

from pyspark.sql import DataFrame

from cotrend.operators.trends import nowcast_backtest, nowcast_errors
from cotrend.sources.warehouse import Warehouse


def backtest_nowcast(
    warehouse: Warehouse, area_weeks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store and return the weekly estimates (``nowcast_backtest``) and per-area errors (``nowcast_errors``)."""
    estimates_table = warehouse.table("nowcast_backtest")
    errors_table = warehouse.table("nowcast_errors")
    estimates_table.replace(nowcast_backtest(area_weeks))
    errors_table.replace(nowcast_errors(estimates_table.read()))
    return estimates_table.read(), errors_table.read()
