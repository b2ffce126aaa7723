"""Distributed execution helpers shared by the operators."""
