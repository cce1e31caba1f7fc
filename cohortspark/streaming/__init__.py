"""Structured Streaming upkeep of indications, index events, onsets and profiles."""
