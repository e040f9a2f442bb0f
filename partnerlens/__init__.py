"""partnerlens: affiliate and referral programme analytics on Apache Spark.

Every report is a lazy function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes filters down and
the work runs on the executors.  Sub-packages:

- ``sources``    declared table schemas and readers
- ``functions``  shared column expressions (ledger predicates, USD money, months,
                 binomial probabilities)
- ``operators``  the reports, audits and statistics
- ``plans``      jobs that read the tables, run a report and write a table
- ``streaming``  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
