"""Receipt sources: tables, message topics, JSON files and a synthetic data generator."""
