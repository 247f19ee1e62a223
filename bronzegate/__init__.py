"""Ingest business data into the bronze layer of a lakehouse and verify its integrity."""

from bronzegate.declarations import Declaration, Entity
from bronzegate.runs import DateWindow, Run
from bronzegate.storage.tables import Lakehouse, Table

__all__ = ["DateWindow", "Declaration", "Entity", "Lakehouse", "Run", "Table"]
