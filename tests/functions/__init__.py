"""Tests for ``reelmart.functions``."""
