"""tallyline: token counting and filtering over tables and streams of delimited text.

Lines from landed files or message payloads are split into comma tokens,
filtered against a blocklist and counted per interval, over sliding windows
and as running totals; message offsets are kept in a ledger so that a reader
can resume, and counts can be appended to a database table.
"""

__version__ = "0.1.0"
