"""Input readers: the stored tables and raw manifest files."""

from atlasfold.sources.tables import (
    InvalidInput,
    SchemaMismatch,
    TableFolder,
    scan_centers,
    scan_column_notes,
    scan_data_model,
    scan_file_view,
    scan_manifest_records,
    scan_projects,
    scan_released_entities,
)

__all__ = [
    "InvalidInput",
    "SchemaMismatch",
    "TableFolder",
    "scan_centers",
    "scan_column_notes",
    "scan_data_model",
    "scan_file_view",
    "scan_manifest_records",
    "scan_projects",
    "scan_released_entities",
]
