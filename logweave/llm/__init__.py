"""Operators for preparing text corpora: filtering, de-duplication, mixing, packing and scoring."""
