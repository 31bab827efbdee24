"""Skill demand trends over time."""
