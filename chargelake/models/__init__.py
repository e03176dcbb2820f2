"""Lightweight, deterministic models trained on the listings: site type, power and growth."""
