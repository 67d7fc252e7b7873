"""Writers: the versioned ledger store and the report folder."""

from doctally.sinks.ledger_store import LedgerStore
from doctally.sinks.reports import write_report_sheets, write_reports

__all__ = ["LedgerStore", "write_report_sheets", "write_reports"]
