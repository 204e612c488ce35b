"""Resolve plant names against the checklist: spelling variants, synonyms and higher taxa."""
