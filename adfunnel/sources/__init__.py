"""Readers and writers for the stored tables and the posted JSON bodies."""
