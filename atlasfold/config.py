"""Settings of a consolidation run.

Every domain-specific value (which projects are test areas, how a manifest
file is recognised, which components describe stored files, ...) is a field
here, so one job definition serves any deployment.  The defaults are the
values of the atlas consortium this library was written for.
"""

from __future__ import annotations

from dataclasses import dataclass

# Projects that hold test or training material and never feed the tables.
DEFAULT_EXCLUDED_PROJECTS = (
    "syn1000000020",
    "syn1000000021",
    "syn1000000022",
    "syn1000000023",
    "syn1000000024",
)

# Text that marks a file as a metadata manifest, matched case-sensitively
# anywhere in the file name.
DEFAULT_MANIFEST_MARKER = "synapse_storage_manifest"

# A component whose name contains any of these (case-sensitive) describes
# stored files and gets size, checksum, cloud path and release columns.
DEFAULT_ASSAY_TOKENS = ("Level", "Auxiliary", "Other", "ExSeq", "Experiment")

# The component whose rows point at other entities through a link column.
DEFAULT_ACCESSORY_COMPONENT = "AccessoryManifest"
DEFAULT_ACCESSORY_LINK = "Accessory Synapse ID"

# Attributes whose valid values are never expanded into more attributes.
DEFAULT_NO_EXPAND = ("Data Type", "Assay Type")

# Identifier columns every component carries ahead of its template.
DEFAULT_ID_ATTRIBUTES = ("entityId", "Uuid", "Id")

# Fixed extra attributes per exact component name, outside the data model.
DEFAULT_EXTRA_ATTRIBUTES = (
    ("BulkRNA-seqLevel2", "Parent Biospecimen ID"),
    ("BulkWESLevel2", "Parent Biospecimen ID"),
    ("ImagingLevel2", "Parent Data File ID"),
)

# Whole-cell spellings that a CSV reader treats as a missing value
# (the default token list of the pandas CSV reader, plus the empty cell).
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Text used when neither the data model nor the column notes describe a column.
DEFAULT_DESCRIPTION = "Description unavailable. Contact DCC for more information"

# Longest column description the warehouse accepts.
DESCRIPTION_LIMIT = 1024

# Published columns typed as integers; every other column is text.
DEFAULT_INTEGER_COLUMNS = ("File_Size", "Manifest_Version")


@dataclass(frozen=True)
class ConsolidationConfig:
    """Parameters of one consolidation run."""

    excluded_projects: tuple[str, ...] = DEFAULT_EXCLUDED_PROJECTS
    manifest_marker: str = DEFAULT_MANIFEST_MARKER
    assay_tokens: tuple[str, ...] = DEFAULT_ASSAY_TOKENS
    accessory_component: str = DEFAULT_ACCESSORY_COMPONENT
    accessory_link: str = DEFAULT_ACCESSORY_LINK
    no_expand: tuple[str, ...] = DEFAULT_NO_EXPAND
    id_attributes: tuple[str, ...] = DEFAULT_ID_ATTRIBUTES
    extra_attributes: tuple[tuple[str, str], ...] = DEFAULT_EXTRA_ATTRIBUTES
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS
    default_description: str = DEFAULT_DESCRIPTION
    description_limit: int = DESCRIPTION_LIMIT
    integer_columns: tuple[str, ...] = DEFAULT_INTEGER_COLUMNS
    center_column: str = "Center"
    manifest_id_column: str = "Manifest_Id"
    manifest_version_column: str = "Manifest_Version"
    component_column: str = "Component"
    # Records per block when numbering manifest records.  A block is the unit
    # of parallelism inside one manifest, so one huge manifest never lands in
    # a single task.
    block_size: int = 65536
    # Upper bound on rows of a side that is broadcast after a size check.
    broadcast_row_limit: int = 2_000_000


DEFAULT_CONFIG = ConsolidationConfig()
