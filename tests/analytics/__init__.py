"""Tests for ``reelmart.analytics``."""
