"""Record cleaning, name linkage and cohort outcome reporting on Spark DataFrames.

Sub-packages:

* ``sources``   -- source tables, spreadsheet grids, workbook decoding, sinks
* ``functions`` -- column expressions (stripping, upper-casing, labels)
* ``operators`` -- group rules, joins, crosstabs, quality checks
* ``plans``     -- roster summaries, the two cohort paths, outcomes, reports
* ``streaming`` -- the admission rate kept current over a decision stream

``cohortlink.jobs`` holds one entry point per job, taking a session and
the folder of source tables.
"""
