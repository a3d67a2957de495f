"""Readers for raw (bronze) tables, landed-file listings and control records."""
