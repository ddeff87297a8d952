"""Table readers with declared schemas, and the table sinks."""

from opsmetrics.sources.schemas import SCHEMAS, schema_of
from opsmetrics.sources.tables import LastMileSources, MarketplaceSources, read_table

__all__ = ["SCHEMAS", "schema_of", "read_table", "LastMileSources", "MarketplaceSources"]
