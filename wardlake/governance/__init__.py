"""Data governance: masking, tagging, catalog registration, grants, audit logging and retention."""
