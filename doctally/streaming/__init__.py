"""Structured Streaming jobs: uploads folded into the ledger as they arrive."""

from doctally.streaming.ledger_stream import LedgerStream

__all__ = ["LedgerStream"]
