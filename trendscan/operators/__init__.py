"""Reusable DataFrame operators shared by the jobs in ``trendscan.plans``."""
