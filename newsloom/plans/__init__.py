"""Plans: the daily run, the backfill, storage, and one job per query."""
