"""Operators for preparing large text corpora: filtering, de-duplication, mixing, tokens and scores."""
