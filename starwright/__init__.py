"""starwright: a Spark-native bronze, silver and gold warehouse for retail CRM and ERP extracts.

The package turns raw operational extracts into a trusted star schema:

* ``functions``  - Column builders for the cleansing rules (trimming, code lists, key repair, dates, money).
* ``operators``  - DataFrame -> DataFrame building blocks (deduplication, version history, surrogate keys,
  joins with NOT IN semantics, quality predicates and profiling).
* ``sources``    - typed bronze readers, the delivered-CSV parser and the versioned warehouse store.
* ``plans``      - the silver, gold, quality, load and reporting jobs composed from the operators.
* ``streaming``  - Structured Streaming jobs for incremental sales deliveries.

Everything runs on Spark's built-in expressions so that the work is planned by Catalyst and spread over a
cluster; no table rows are collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
