"""Dashboard queries. Each builds a lazy plan over a stored or on-the-fly ``StarSchema``."""
