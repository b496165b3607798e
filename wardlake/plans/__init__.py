"""End-to-end refresh pipelines that run jobs in dependency order and resume after interruption."""
