"""recordflow: Spark jobs that turn messy traffic-ticket records into clean tables,
place lookups and category predictions.

Sub-packages:

* ``sources``   -- raw inputs: CSV drops stored line by line, the postal directory.
* ``functions`` -- ``Column -> Column`` helpers: text normal forms, dates, rules, geometry.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks and learned stages.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the load, counts, sessions and scoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
