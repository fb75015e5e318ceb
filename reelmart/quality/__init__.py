"""Data quality: source constraint checks, validated ingestion and warehouse audits."""
