"""Tests for ``reelmart.sources``."""
