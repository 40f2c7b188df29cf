"""careflow: Spark jobs for a medicine home-delivery service and its data analyses.

The package is organised by role:

* ``functions``  - column expressions (dates, percents, text cleaning, predicates).
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks (scoping,
  latest-edit selection, correlation matrices, model helpers).
* ``sources``    - table loading with declared schemas, file ingestion
  (CSV folders, mixed encodings, workbooks) and snapshot publishing.
* ``plans``      - the named jobs: workflow stages, reports, ticket figures,
  text analytics, statistics and models.
* ``streaming``  - Structured Streaming jobs over submitted edits.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
