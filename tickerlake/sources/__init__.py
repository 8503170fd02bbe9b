"""Readers of the delivered tables and writers of the job outputs."""

from tickerlake.sources.tables import (
    BAR_FILES_SCHEMA, BARS_SCHEMA, CORPORATE_ACTIONS_SCHEMA, LISTINGS_SCHEMA, MODEL_REGISTRY_SCHEMA, WATCHLISTS_SCHEMA,
    read_bar_files, read_bars, read_corporate_actions, read_listings, read_model_registry, read_table, read_watchlists,
)

__all__ = [
    "BAR_FILES_SCHEMA", "BARS_SCHEMA", "CORPORATE_ACTIONS_SCHEMA", "LISTINGS_SCHEMA", "MODEL_REGISTRY_SCHEMA", "WATCHLISTS_SCHEMA",
    "read_bar_files", "read_bars", "read_corporate_actions", "read_listings", "read_model_registry", "read_table", "read_watchlists",
]
