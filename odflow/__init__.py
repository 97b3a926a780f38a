"""odflow: airline origin-and-destination (O&D) analytics on Spark.

The package derives, for every booked flight segment, where its journey
starts and ends, how far the leg and the journey are, and whether the leg is
reported under its own airport pair or under the whole journey's.  Around that
core job it offers data-quality audits, traffic and network analytics, change
data capture, incremental refreshes and Structured Streaming variants.

Every step is a DataFrame-to-DataFrame function made of Spark built-ins, so
Catalyst can prune columns, push filters into the Parquet scans and keep the
work inside whole-stage code generation.
"""

from odflow.config import HOME_CARRIER, Options

__all__ = ["HOME_CARRIER", "Options"]
