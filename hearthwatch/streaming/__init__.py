"""Stateful transformations of the message stream, and utilities to run and replay them."""
