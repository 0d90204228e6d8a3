"""Compositions of operators: roster summaries, cohort paths, outcomes, reports, audit."""
