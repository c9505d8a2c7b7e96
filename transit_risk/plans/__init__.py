"""The jobs: monthly models, reports, quality checks, explorer data and incremental updates."""
