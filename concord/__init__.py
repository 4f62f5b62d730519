"""Reconcile two systems holding the same customers, on Spark."""
