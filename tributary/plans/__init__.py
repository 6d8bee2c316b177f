"""The video warehouse: entity rules, staging, gold building, the pipeline and queries."""
