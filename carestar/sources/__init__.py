"""Table specs, typed scans, validated loads and table generators."""

from carestar.sources.scan import conform, read_raw, read_table, typed_scan
from carestar.sources.schema import SPECS, spec

__all__ = ["SPECS", "conform", "read_raw", "read_table", "spec", "typed_scan"]
