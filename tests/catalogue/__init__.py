"""Tests for ``reelmart.catalogue``."""
