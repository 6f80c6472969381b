"""Warehouse tables maintained by the load jobs, and their registration in the Spark catalog."""

from playlog.warehouse.lease import WarehouseBusy
from playlog.warehouse.store import Warehouse

__all__ = ["Warehouse", "WarehouseBusy"]
