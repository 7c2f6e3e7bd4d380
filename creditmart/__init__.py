"""creditmart: a Spark-native loan-performance mart and default-label store.

The package turns a raw, text-typed loan ledger (one row per loan per monthly
snapshot, delivered as landing files) into three layers:

* bronze: the ledger rows of each snapshot date, kept as given text, stored as
  headered CSV partitioned by ``snapshot_date``;
* silver: typed rows with months on book, missed installments, first missed
  date and days past due, stored as Parquet partitioned by ``snapshot_date``;
* gold: point-in-time default labels (``{dpd}dpd_{mob}mob``), stored as Parquet
  partitioned by ``label_def`` and ``snapshot_date``.

On top of the layers sit portfolio, delinquency, data-quality, restatement and
streaming jobs.  Every job is a declarative DataFrame plan; nothing collects
data rows to the driver.

Subpackages:

* ``functions``: column expressions (text parsing, delinquency maths, calendar);
* ``sources``: readers and writers of the input tables and the layer stores;
* ``operators``: DataFrame -> DataFrame transformations;
* ``plans``: runnable jobs that wire sources, operators and stores together;
* ``streaming``: Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
