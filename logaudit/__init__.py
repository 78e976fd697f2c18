"""Security-log compliance analytics on Apache Spark.

Log lines and files are normalized into one audit-record schema, masked for
IP addresses and secrets, matched against an ordered catalog of NIST SP 800-53
control rules, and kept in an append-only signal ledger with SHA-256 receipts.
Reports over the ledger (completeness, velocity, priority per category,
integrity, liveness, alerts) are ordinary DataFrame transformations, so they
run the same way on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
