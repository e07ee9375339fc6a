"""Audits of how invalid, duplicate, unmatched or reissued records affect the reports."""
