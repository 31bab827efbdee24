"""Skill demand by employer, location and salary."""
