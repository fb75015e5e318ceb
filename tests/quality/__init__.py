"""Tests for ``reelmart.quality``."""
