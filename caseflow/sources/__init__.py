"""Source tables: declared schemas, loading and validation."""

from caseflow.sources.schemas import SCHEMAS, TABLES
from caseflow.sources.tables import Sources, load_tables

__all__ = ["SCHEMAS", "TABLES", "Sources", "load_tables"]
