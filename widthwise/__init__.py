"""Layout-driven ingestion and data quality for fixed-width feeds, on Spark."""

from widthwise.functions.rules import (
    check_date,
    check_length,
    check_list,
    check_optional,
    check_regex,
    check_required,
)
from widthwise.layout import Field, Layout, LayoutError, Mode, RecordType
from widthwise.operators.documents import format_datetimes, to_documents
from widthwise.operators.layers import RunStamp, audit_trail, bronze, gold, silver
from widthwise.operators.slicing import slice_fields
from widthwise.operators.validation import validate
from widthwise.plans.configured_run import (
    RunOptions,
    RunResult,
    run_configs,
    run_pipeline,
)
from widthwise.sources.collection import (
    ClientCollection,
    FolderCollection,
    mongodb_collection,
    write_documents,
)
from widthwise.sources.feed import Feed, read_feed, read_text_feed
from widthwise.sources.layout_files import load_catalog, load_layout
from widthwise.sources.run_configs import ConfigError
from widthwise.sources.storage import write_layer
from widthwise.sources.text_files import (
    read_fixed_width,
    read_json_documents,
    scan_lines,
)

__all__ = [
    "ClientCollection",
    "ConfigError",
    "Feed",
    "Field",
    "FolderCollection",
    "Layout",
    "LayoutError",
    "Mode",
    "RecordType",
    "RunOptions",
    "RunResult",
    "RunStamp",
    "audit_trail",
    "bronze",
    "check_date",
    "check_length",
    "check_list",
    "check_optional",
    "check_regex",
    "check_required",
    "format_datetimes",
    "gold",
    "load_catalog",
    "load_layout",
    "mongodb_collection",
    "read_feed",
    "read_fixed_width",
    "read_json_documents",
    "read_text_feed",
    "run_configs",
    "run_pipeline",
    "scan_lines",
    "silver",
    "slice_fields",
    "to_documents",
    "validate",
    "write_documents",
    "write_layer",
]
