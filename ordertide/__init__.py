"""Event-time analytics on order events with PySpark, for streaming and batch workloads."""
