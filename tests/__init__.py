"""Tests for ``reelmart``."""
