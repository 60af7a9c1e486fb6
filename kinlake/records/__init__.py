"""Bulk equivalents of the app's API: validating, inserting, upserting and looking up records and files."""
