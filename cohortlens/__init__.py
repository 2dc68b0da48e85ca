"""cohortlens: course-participation monitoring on Spark.

From a roster of students and event logs of session attendance and
assignment deliveries, cohortlens builds per-student monitoring tables
(item cells, activity summaries, a weighted completion score and pending
work), per-item and per-cohort reports, data-quality audits, programme
calendar checks, streaming refreshes and a few models, all as Spark
DataFrame plans.

Layout:

* ``sources``    table schemas, loaders, CSV input/output, versioned outputs
* ``functions``  column expressions (percentages, score, pending lists, ...)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs that read a table folder and return a DataFrame
* ``streaming``  Structured Streaming jobs over the same logs
"""

__version__ = "0.1.0"
