"""Scans: tables, export files, export archives and the key-value stores."""
