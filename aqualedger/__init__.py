"""aqualedger: metered-utility billing and receivables analytics on Apache Spark.

Every operator is a function from DataFrames to DataFrames. Readings, payments,
credit commands and account changes go in as tables (or streams); priced bills,
penalties, ledgers, clean customer records and reports come out.

Subpackages:

* ``sources``   – declared table schemas, readers, file listings, report and snapshot sinks
* ``functions`` – reusable column expressions (names, phones, ages, dates, settings)
* ``operators`` – the billing, penalty, payment, credit, customer and report operators
* ``plans``     – ready-to-run jobs that read a table folder and apply the operators
* ``streaming`` – Structured Streaming jobs for login lockouts, code checks and posting
"""

__version__ = "0.1.0"
