"""Readers for the saved tables and the live ticketing API."""
