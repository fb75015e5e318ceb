"""Tests of ``reelmart.operators``."""
