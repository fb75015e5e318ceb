"""Tests for ``reelmart.streaming``."""
