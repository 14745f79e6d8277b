"""The incident-and-weather warehouse built from the library's operators."""
