"""Readers and writers: raw tables, workbooks, yearly exports, stored tables and reports."""
