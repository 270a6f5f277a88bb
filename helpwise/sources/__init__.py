"""Readers for the help-centre tables and the uploaded activity files."""
