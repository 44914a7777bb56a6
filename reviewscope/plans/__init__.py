"""End-to-end analyses: ready-to-run queries over a data folder and whole jobs with sinks."""
