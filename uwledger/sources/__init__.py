"""Input tables, spreadsheet exports and stored-table writers."""

from uwledger.sources.sinks import (
    export_bundle,
    export_csv,
    plain_text_columns,
    read_export,
    replace_snapshots,
    snapshots_of,
    write_snapshots,
)
from uwledger.sources.tables import (
    read_date_fixes,
    read_ledger,
    read_prior_study,
    read_table,
    read_xol_terms,
    table_path,
)

__all__ = [
    "export_bundle",
    "export_csv",
    "plain_text_columns",
    "read_date_fixes",
    "read_ledger",
    "read_export",
    "read_prior_study",
    "read_table",
    "read_xol_terms",
    "table_path",
    "replace_snapshots",
    "snapshots_of",
    "write_snapshots",
]
