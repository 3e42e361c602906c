"""Helpers for working on a cluster, which know nothing about rides."""
