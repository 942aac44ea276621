"""Monitoring of past and running jobs, based on the refresh log."""
