"""Tests for ``reelmart.warehouse``."""
