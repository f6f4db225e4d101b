"""Reading source tables and storing versioned warehouse tables."""

from starforge.sources.store import TableStore
from starforge.sources.tables import conform, read_table

__all__ = ["TableStore", "conform", "read_table"]
