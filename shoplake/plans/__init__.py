"""The jobs, grouped by subject; ``<job>.sql`` beside them states a job's result in DuckDB SQL."""
