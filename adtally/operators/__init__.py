"""Lazy DataFrame transforms; only the gates run an action."""
