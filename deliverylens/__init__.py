"""Delivery-marketplace analytics on Spark.

Lazy ``DataFrame -> DataFrame`` functions that turn four raw tables of a
grocery-delivery service (a product catalogue, orders with their baskets, and
the event logs of users and couriers) into daily profit, unit-economics,
audience and courier-load reports, plus batch and streaming jobs that validate,
publish and refresh them.
"""

from deliverylens.sources.tables import DeliveryTables, load_tables

__all__ = ["DeliveryTables", "load_tables"]
