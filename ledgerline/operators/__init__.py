"""DataFrame-to-DataFrame operators: silver, gold, reports, runs and lineage."""
