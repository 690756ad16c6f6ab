"""Accounting analytics on Spark: builds ledgers and financial statements from replicated bookkeeping tables."""

from bookwright.plans.books import Books
from bookwright.settings import AccountNames, Settings
from bookwright.sources.entity_tables import EntityTables
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

__all__ = ["AccountNames", "Books", "EntityTables", "Settings", "Source", "Warehouse"]
