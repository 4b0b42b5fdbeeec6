"""ledgerline: statement ingestion and credit-factor scoring on Apache Spark.

Turns many providers' raw mobile-money and bank-agent statements into one
validated, deduplicated ledger and computes per-account credit factors and
scorecard bands for every account at once.

Layout:
  functions/  column expressions (amount and date cleaning, labels, rules)
  sources/    table and file readers
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read tables by folder and return results
  streaming/  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
