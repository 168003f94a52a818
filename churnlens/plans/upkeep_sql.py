"""Reference SQL for the upkeep jobs of ``plans.upkeep``, for tests in DuckDB."""

HISTORY_CLEANUP_SQL = "SELECT DISTINCT * FROM label_history WHERE batch_id <> 0 AND churn IN (0, 1)"
