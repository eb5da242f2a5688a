"""DataFrame operators: tokens, counts, windows, running totals, lookups, records, ledgers and scans."""
