"""Tests for ``reelmart.insights``."""
