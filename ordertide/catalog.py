"""Registry of streaming jobs and reports by name, for the CLI and schedulers."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from ordertide import models, plans, streaming
from ordertide.streaming import (
    alerts,
    exports,
    feeds,
    lateness,
    order_job,
    outcomes,
    rollups,
    upserts,
)
from ordertide.streaming.runner import Job

Report = Callable[[SparkSession, str], DataFrame]

# Streaming jobs whose only input is the topic.
STREAM_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        order_job.order_tables,
        feeds.message_audit,
        feeds.distinct_events,
        lateness.late_messages,
        lateness.guarded_customer_value,
        upserts.current_order_state,
        upserts.live_customer_value,
        upserts.net_customer_value,
        exports.current_tables,
        rollups.hourly_rollup,
        rollups.customer_sessions,
        rollups.top_products,
        rollups.active_counts,
        outcomes.order_outcomes,
        alerts.cancel_alerts,
    )
}


def discover_reports() -> dict[str, Report]:
    """Return the library's `run_NAME(spark, data_dir)` functions, keyed by NAME."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (streaming, plans, models)
        for module in iter_modules(package.__path__)
    )
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if name.startswith("run_")
    }
