"""Whole plans: batch results over a feed warehouse and batch jobs with outputs."""
