"""Column expressions shared by the operators."""

from atlasfold.functions.storage import cloud_scheme, cloud_storage_path
from atlasfold.functions.text import (
    contains_any,
    ends_in_quotes,
    normalize_label,
    null_if_token,
    sanitize_name,
    sanitize_name_text,
    split_csv_fields,
    strip_spaces,
)

__all__ = [
    "cloud_scheme",
    "cloud_storage_path",
    "contains_any",
    "ends_in_quotes",
    "normalize_label",
    "null_if_token",
    "sanitize_name",
    "sanitize_name_text",
    "split_csv_fields",
    "strip_spaces",
]
