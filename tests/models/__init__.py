"""Tests of ``reelmart.models``."""
