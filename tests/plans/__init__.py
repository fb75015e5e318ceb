"""Tests for ``reelmart.plans``."""
