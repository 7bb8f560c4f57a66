"""Table-level jobs: silver cleaning, gold marts and their reports, analysis,
operational reports, data quality and the layer pipelines."""
