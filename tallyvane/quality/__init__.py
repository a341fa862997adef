"""Data quality checks on landed and stored data: rejects, changes and anomalies."""
