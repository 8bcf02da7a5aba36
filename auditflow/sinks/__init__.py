"""Report, host report and ledger writers."""
