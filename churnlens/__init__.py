"""churnlens: customer-retention analytics on Spark.

Landed customer records and record-topic messages are decoded with declared
schemas, imputed and encoded with MLlib, scored by a random forest overridden
by business rules, and stored so that a replay never duplicates or loses a row.
Dashboard reports (cohort filters, KPIs, distributions, spend by tenure,
trendline, risk scores, paged search) are plain DataFrame functions over the
stored predictions.

Sub-packages:

* ``sources``   - readers and writers: landed CSV files, the record topic,
  the training history, the prediction store, CSV export.
* ``functions`` - ``Column`` builders: business rules, risk scores, text
  parameters, display formats.
* ``operators`` - ``DataFrame -> DataFrame`` transforms: cohorts, reports,
  sampling, ordering, features and the model.
* ``plans``     - jobs of ``(spark, root)`` that read the tables under a
  folder and compose the operators.
* ``streaming`` - Structured Streaming jobs: file and topic ingest, scoring
  and storing, the prediction feed and live counts.
"""

__version__ = "0.1.0"
