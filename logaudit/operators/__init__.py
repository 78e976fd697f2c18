"""DataFrame-to-DataFrame operators: normalize, redact, classify, ledger, reports, monitoring."""
