"""Marketplace and last-mile delivery analytics on Spark DataFrames.

The package rebuilds four analyst pipelines as composable Spark jobs:

* daily marketplace KPIs (buyers, new buyers, sellers, new and active users),
* daily driver productivity (delivered and handed-over parcels by weight class),
* a change audit over the daily driver roster,
* duplicate-key flags for driver-day tables,

plus the data-quality reports, sinks and streaming variants built from the same
operators. Every job is expressed with built-in Spark expressions so that
Catalyst can prune, push down and plan it; nothing row-level runs in Python.
"""

from opsmetrics.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
