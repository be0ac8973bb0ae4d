"""The warehouse's jobs: star schema, reports, loaders, data-quality checks and analytics."""
