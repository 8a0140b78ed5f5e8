"""Component supply planning on Spark: stock balances, shipment ledgers, forecasts and orders."""

from supplyplan.settings import Horizon, OrderSettings, Settings

__all__ = ["Horizon", "OrderSettings", "Settings"]
