"""Tests for ``reelmart.reports``."""
