"""Inputs and outputs: JSON messages, CSV staging files, key-value dumps and stored tables."""
