"""Flows, their steps that apply operators to stored tables, and the run log."""
